"""PII candidate extraction, and the regex, gazetteer and context labeling functions that vote on candidates.

All patterns run in time linear in the text length: quantifiers are possessive, and no match is attempted
from inside a run of the pattern's leading characters.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorsight.llm.expressions import let
from tremorsight.llm.spans import find_matches

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "address", "name")

# Rule patterns. A match that passes ``is_valid`` is treated as PII regardless of the labeler votes.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Heuristic patterns. A match is treated as PII only if the labeler votes support it.
_SPELLED_EMAIL = (
    r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
)
_LOCAL_PHONE = (
    r"(?<![\w+.-])(?<!\d )(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{4}(?![ .-]?\d)"
)
_SSN = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
_IBAN = r"\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?\b"
_ADDRESS = r"(?<![\w.-])\d{1,5}(?: \p{Lu}\p{Ll}++){2,4}"

# Context cues: words next to a span that indicate whether or not it is PII.
_TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Dr",
    "Prof",
    "Dear",
    "Herr",
    "Frau",
    "Madame",
    "Monsieur",
    "Señor",
    "Señora",
)
_CUES = {
    "email": "e-?mail|contact|write to|correo|courriel",
    "ip": "ip|client|host|logged in from",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|call|tel|mobile|fax|telefon|téléphone|teléfono",
    "ssn": "ssn|social security",
    "iban": "iban|account|konto|compte|cuenta",
    "address": "address|lives? at|ship to|adresse|dirección",
    "name": "|".join([*_TITLES, "name", "signed by", "regards", "sincerely"]),
}
_NEGATIVE_CUES = "version|release|build|order|invoice|isbn|serial|tracking|ticket|sku|section|chapter"
_UNITS = "bytes|[kmg]b|ms|km|usd|eur"

# The typical format of each PII kind.
_TYPICAL_FORMATS = {
    "email": r"[^.].*(?:\.|dot[\])] ?)[A-Za-z]{2,24}",
    "ip": r"(?:(?:0|[1-9]\d{0,2})(?:\.|$)){4}",
    "card": r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,13}",
}


def _parse_word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


@dataclass(frozen=True)
class Gazetteer:
    """Lookup word lists. The defaults are a few common entries in English, German, French and Spanish."""

    given_names: frozenset[str] = _parse_word_set(
        "Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Daniel David Elizabeth Emily Emma François Hans "
        "Isabel James Jane Javier Jean Jennifer John José Juan Julia Klaus Laura Linda Lucas Manuel Maria María Marie "
        "Mary Michael Nathalie Patricia Paul Peter Pierre Richard Robert Sarah Sophie Stefan Susan Thomas William"
    )
    family_names: frozenset[str] = _parse_word_set(
        "Anderson Becker Bernard Brown Davis Doe Dubois Durand Fernández Fischer García Garcia González Johnson "
        "Jones Lee López Martin Martínez Meyer Miller Moreau Müller Petit Rodríguez Schmidt Schneider Smith Taylor "
        "Wagner Weber Williams Wilson"
    )
    streets: frozenset[str] = _parse_word_set(
        "Avenue Ave Boulevard Court Drive Lane Place Road Rd Square Street St Way"
    )
    things: frozenset[str] = _parse_word_set(
        "Bank City Company Foundation Inc Institute License Ltd Museum River University"
    )
    mail_domains: frozenset[str] = _parse_word_set(
        "com de edu es eu fr gov info io net org uk"
    )
    shared_mailboxes: frozenset[str] = _parse_word_set(
        "admin info noreply no-reply postmaster sales support webmaster"
    )


def find_candidate_spans(text: Column, gazetteer: Gazetteer) -> Column:
    """Return all candidate PII spans, flagged with ``valid`` (passes validation) and ``is_sure`` (valid rule match)."""
    rest_of_word = r"\p{Ll}++" + "".join(rf"(?<!{title})" for title in _TITLES)
    # A run of capitalised words is split at a title and before a given name: "Yesterday Anna Weber" gives "Anna Weber".
    next_word = rf" (?=\p{{Lu}})(?!{_alternation_pattern(gazetteer.given_names)} \p{{Lu}})\p{{Lu}}{rest_of_word}"
    name_pattern = rf"\p{{Lu}}(?=\p{{Ll}}++ \p{{Lu}})(?<![\p{{L}}\d].){rest_of_word}(?:{next_word})++"

    def find_matches_if(condition: Column, patterns: Mapping[str, str]) -> Column:
        matches = F.concat(
            *(find_matches(text, pattern, kind) for kind, pattern in patterns.items())
        )
        return F.when(condition, matches).otherwise(F.array())

    def make_validator(is_rule: bool) -> Callable[[Column], Column]:
        def validate(span: Column) -> Column:
            return let(
                is_valid(span),
                lambda ok: span.withField("valid", ok).withField(
                    "is_sure", ok & is_rule
                ),
            )

        return validate

    def find_all_kinds(has_digits: Column) -> Column:
        rule_spans = F.concat(
            find_matches_if(text.contains("@"), {"email": EMAIL}),
            find_matches_if(has_digits, {"ip": IP, "card": CARD, "phone": PHONE}),
        )
        heuristic_spans = F.concat(
            find_matches_if(
                text.contains("[at]") | text.contains("(at)"), {"email": _SPELLED_EMAIL}
            ),
            find_matches_if(
                has_digits,
                {
                    "phone": _LOCAL_PHONE,
                    "ssn": _SSN,
                    "iban": _IBAN,
                    "address": _ADDRESS,
                },
            ),
            find_matches(text, name_pattern, "name"),
        )
        return F.concat(
            F.transform(rule_spans, make_validator(True)),
            F.transform(heuristic_spans, make_validator(False)),
        )

    return let(text.rlike("[0-9]"), find_all_kinds)


def is_valid(span: Column) -> Column:
    """Return whether a span passes the range, length or checksum validation for its kind, or null if it has none."""
    value = span.value
    digits = F.regexp_replace(value, "[^0-9]+", "")
    octets_in_range = F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )
    checks = {
        "email": F.lit(True),
        "ip": octets_in_range,
        "card": F.length(digits).between(12, 19) & _passes_luhn(digits),
        "phone": F.length(digits).between(9, 15),
        "ssn": ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        "iban": _passes_mod_97(F.replace(value, F.lit(" "))),
    }
    return _select_by_kind(span, checks)


def votes(span: Column, gazetteer: Gazetteer) -> dict[str, Column]:
    """Return each labeler's vote on a candidate, keyed by labeler name: 1 for PII, -1 for not PII, 0 to abstain."""
    value = span.value
    is_typical = _select_by_kind(
        span,
        {
            kind: value.rlike(f"^(?:{pattern})$")
            for kind, pattern in _TYPICAL_FORMATS.items()
        },
    )
    is_implausible_name = (span.kind == "name") & value.rlike(
        r"^(?:\S++ ){3}|(?<!\S)(\S++) \1(?!\S)"
    )
    personal_checks = {
        "email": value.rlike(rf"(?i)\b{_alternation_pattern(gazetteer.mail_domains)}$"),
        "card": value.rlike("^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"),
        "address": value.rlike(rf" {_alternation_pattern(gazetteer.streets)}\b"),
        "name": value.rlike(
            rf"^{_alternation_pattern(gazetteer.given_names)} | {_alternation_pattern(gazetteer.family_names)}$"
        ),
    }
    impersonal_checks = {
        "email": value.rlike(
            rf"(?i)^{_alternation_pattern(gazetteer.shared_mailboxes)} ?[@\[(]"
        ),
        "ip": value.rlike(r"^(?:0|10|127|255|192\.168)\."),
        "card": value.rlike(r"^(\d)(?:\D?\1)++$"),
        "name": value.rlike(
            rf"\b{_alternation_pattern(gazetteer.things | gazetteer.streets)}\b"
        ),
    }
    has_personal_cue = _select_by_kind(
        span,
        {
            kind: span.before.rlike(_preceding_cue_pattern(cues))
            for kind, cues in _CUES.items()
        },
    )
    has_technical_cue = span.before.rlike(
        _preceding_cue_pattern(_NEGATIVE_CUES)
    ) | span.after.rlike(rf"(?i)^ ?(?:{_UNITS})\b")
    # A digits-only value could be any kind of number, so the format labeler abstains.
    is_typical = F.when(value.rlike(r"\D"), is_typical)
    return {
        "usual_shape": _vote(is_typical, ~is_typical | is_implausible_name),
        "check_digits": _vote(span.valid, ~span.valid),
        "listed": _vote(_select_by_kind(span, personal_checks), F.lit(False)),
        "listed_as_impersonal": _vote(
            F.lit(False), _select_by_kind(span, impersonal_checks)
        ),
        "personal_context": _vote(has_personal_cue, F.lit(False)),
        "technical_context": _vote(F.lit(False), has_technical_cue),
    }


def features(span: Column) -> Column:
    """Return the classifier features other than votes: length bucket and adjacent character classes, crossed with kind."""

    def classify_char(character: Column) -> Column:
        char_class = F.when(character.rlike(r"[\p{L}\d]"), "word").when(
            character.rlike(r"\S"), "mark"
        )
        return char_class.otherwise("space")

    feature_cols = {
        "length": F.least(F.floor(F.length(span.value) / 8), F.lit(4)),
        "before": classify_char(F.right(span.before, F.lit(1))),
        "after": classify_char(F.left(span.after, F.lit(1))),
    }
    return F.array(
        *(
            F.concat_ws(":", span.kind, F.lit(name), value)
            for name, value in feature_cols.items()
        )
    )


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _select_by_kind(span: Column, cases: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(span.kind == kind, value) for kind, value in cases.items())
    )


def _alternation_pattern(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, sorted(words))) or '(?!)'})"


def _preceding_cue_pattern(cues: str) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\W++(?:number|no|address|is|me|us|at|on)\b)*+[\s.,:=#]*+$"


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.concat(F.substring(iban, 5, 40), F.substring(iban, 1, 4))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
