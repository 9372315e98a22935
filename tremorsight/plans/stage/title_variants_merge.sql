WITH spellings AS (SELECT project, article, sum(views) AS views FROM counts GROUP BY ALL),
cleaned AS (
    SELECT *, trim(nfc_normalize(coalesce(
        CASE WHEN regexp_full_match(article, '([^%]|%[0-9A-Fa-f]{2})*') THEN try(url_decode(article)) END,
        article)), '_') AS title
    FROM spellings
)
SELECT project,
       CASE WHEN title[1] BETWEEN 'a' AND 'z' THEN upper(title[1]) || title[2:] ELSE title END AS canonical_title,
       count(*) AS n_spellings, sum(views)::BIGINT AS total_views,
       first(article ORDER BY views DESC, article) AS main_spelling
FROM cleaned
GROUP BY ALL
HAVING n_spellings > 1
