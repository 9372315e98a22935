"""From raw documents to token ids for training: filter, deduplicate, decontaminate, tokenise.

Each stage takes the session, the previous stage's output, and the data directory containing ``documents``,
``labels`` and ``benchmark``. Every stage except the last returns an unmodified subset of its input rows.
Empty input produces empty output, null text is treated as empty, and long text is never truncated. Duplicate rows
are removed during exact deduplication, null ids rank last in tie-breaks, and extra columns pass through regardless
of their names or values.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorsight.llm import bpe
from tremorsight.llm.corpus import read, read_documents
from tremorsight.llm.decontamination import drop_contaminated
from tremorsight.llm.exact_dedup import drop_exact_duplicates
from tremorsight.llm.near_dedup import drop_near_duplicates
from tremorsight.llm.quality import QualityModel, drop_low_quality
from tremorsight.llm.queries import load_multilingual_vocabulary, read_training_labels
from tremorsight.llm.storage import new_scratch_path, stored
from tremorsight.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labels in ``sf_dir``. Keep all if there are no labels."""
    return drop_low_quality(
        docs, QualityModel.fit(docs, read_training_labels(spark, sf_dir))
    )


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the smallest id."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80 percent overlap of five-word shingles), keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5 percent of the words overlap with the benchmark."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each ``doc_id`` with its token ``ids``, ``n_tokens``, and the SHA-256 digest of the decoded bytes."""
    return bpe.encode(docs, load_multilingual_vocabulary(), ["ids", "decoded"]).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality", filter_quality),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("decontamination", decontaminate),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet under the stage name in ``output_dir`` (a scratch directory by
    default), then read back as the next stage's input.
    """
    output_dir = output_dir or new_scratch_path(spark, "pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line or under spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the result of each stage")
    args = parser.parse_args()
    tokens_df = run(build_session(), args.data, args.output)
    tokens_df.agg(
        F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    ).show()


if __name__ == "__main__":
    main()
