"""Expected results as SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant computes one job's result from the raw tables, registered as
views under their table names.  The tests run them next to the Spark jobs
and compare the rows; they are a second, independent statement of the
semantics, not the way the jobs run.
"""

from __future__ import annotations

# White space stripped from texts: Unicode White_Space plus U+001C..U+001F.
WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NON_WS = WS.replace("[", "[^", 1)

# Bronze rows of both post feeds (message columns kept).
BRONZE_POSTS_CTE = f"""
msg AS (
  SELECT topic, "partition", "offset", "timestamp", value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM post_messages
),
bronze AS (
  SELECT topic, "partition", "offset", "timestamp", value, j,
         json_extract_string(j, '$.id_str') AS id_str,
         json_extract_string(j, '$.created_at') AS created_at,
         regexp_replace(json_extract_string(j, '$.source'), '<[^>]*>', '', 'g') AS source,
         regexp_replace(
           regexp_replace(
             coalesce(nullif(json_extract_string(j, '$.extended_tweet.full_text'), ''),
                      nullif(json_extract_string(j, '$.retweeted_status.extended_tweet.full_text'), ''),
                      nullif(json_extract_string(j, '$.text'), ''), ''),
             '[\\r\\n]', '', 'g'),
           '^{WS}+|{WS}+$', '', 'g') AS text,
         CASE WHEN json_type(j, '$.entities.urls') = 'ARRAY'
              THEN json_extract_string(j, '$.entities.urls[*].expanded_url') END AS expanded_url,
         CASE WHEN json_type(j, '$.entities.media') = 'ARRAY'
              THEN json_extract_string(j, '$.entities.media[*].media_url_https') END AS media_url_https
  FROM msg
  WHERE json_extract_string(j, '$.id_str') IS NOT NULL
),
posts AS (
  SELECT *, sha256(text) AS hash FROM bronze
)"""

POST_BRONZE_INGEST_SQL = f"""
WITH {BRONZE_POSTS_CTE}
SELECT id_str, created_at, source, text, hash, expanded_url, media_url_https
FROM posts WHERE topic = 'mixed_posts'
"""

HASHTAG_ROWS_CTE = """
tag_lists AS (
  SELECT topic, id_str,
         list_filter(string_split(replace(replace(text, chr(10), ' '), chr(13), ''), ' '),
                     lambda t: contains(t, '#')) AS tags
  FROM posts
),
hashtag_rows AS (
  SELECT topic, id_str, 0 AS position, 'no tags' AS hashtag FROM tag_lists WHERE len(tags) = 0
  UNION ALL
  SELECT topic, id_str, CAST(generate_subscripts(tags, 1) - 1 AS INTEGER) AS position, unnest(tags) AS hashtag
  FROM tag_lists WHERE len(tags) > 0
)"""

HASHTAG_ROWS_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {HASHTAG_ROWS_CTE}
SELECT topic, id_str, CAST(position AS INTEGER) AS position, hashtag FROM hashtag_rows
"""

HASHTAG_COUNTS_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {HASHTAG_ROWS_CTE}
SELECT hashtag, count(*) AS count FROM hashtag_rows GROUP BY hashtag ORDER BY count DESC, hashtag
"""

TRENDING_HASHTAGS_STREAM_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {HASHTAG_ROWS_CTE}
SELECT hashtag, count(*) AS count FROM hashtag_rows WHERE topic = 'mixed_posts'
GROUP BY hashtag ORDER BY count DESC, hashtag
"""

TRENDING_TOP20_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {HASHTAG_ROWS_CTE},
counts AS (
  SELECT hashtag, count(*) AS count FROM hashtag_rows
  WHERE topic = 'mixed_posts' AND hashtag <> 'no tags' GROUP BY hashtag
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, hashtag) AS INTEGER) AS rank, hashtag, count
FROM counts ORDER BY count DESC, hashtag LIMIT 20
"""

POST_LINKS_CTE = f"""
link_lists AS (
  SELECT topic, id_str,
         list_concat(list_filter(coalesce(expanded_url, []), lambda u: u IS NOT NULL),
                     regexp_extract_all(text, 'https?://{NON_WS}+')) AS all_links
  FROM posts
),
distinct_links AS (
  SELECT topic, id_str, list_filter(all_links, lambda x, i: list_position(all_links, x) = i) AS links
  FROM link_lists
),
post_links AS (
  SELECT topic, id_str, unnest(links) AS link FROM distinct_links
)"""

POST_LINKS_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {POST_LINKS_CTE}
SELECT topic, id_str, link FROM post_links
"""

LINK_DOMAIN_COUNTS_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {POST_LINKS_CTE}
SELECT CASE WHEN contains(link, '://') THEN lower(regexp_extract(link, '://([^/?#:]*)', 1)) END AS host,
       count(*) AS links, count(DISTINCT id_str) AS posts
FROM post_links GROUP BY 1
"""

CLIENT_COUNTS_SQL = f"""
WITH {BRONZE_POSTS_CTE}
SELECT source AS client, count(*) AS posts FROM posts GROUP BY source
"""

USER_POST_COUNTS_SQL = f"""
WITH {BRONZE_POSTS_CTE}
SELECT json_extract_string(j, '$.user.id_str') AS user_id, count(*) AS messages, count(DISTINCT id_str) AS posts
FROM posts GROUP BY 1
"""

# Keyword matching: '#' and '@' removed, lower case, both sides padded with a space.
KEYWORD_CTE = """
phrases AS (
  SELECT DISTINCT list_name, ' ' || lower(regexp_replace(phrase, '[#@]', '', 'g')) || ' ' AS p
  FROM keyword_lists
  WHERE trim(' ' || lower(regexp_replace(phrase, '[#@]', '', 'g')) || ' ') <> ''
)"""


def keyword_hit(text_expr: str, list_name: str) -> str:
    """SQL predicate: the text holds a phrase of ``list_name``."""
    return (f"EXISTS (SELECT 1 FROM phrases ph WHERE ph.list_name = '{list_name}' AND "
            f"contains(' ' || lower(regexp_replace(coalesce({text_expr}, ''), '[#@]', '', 'g')) || ' ', ph.p))")


KEYWORD_FLAG_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {KEYWORD_CTE}
SELECT topic, id_str, text, CASE WHEN {keyword_hit('text', 'positive')} THEN 1 ELSE 0 END AS label
FROM posts
"""

DEDUP_CTE = """
dedup AS (
  SELECT topic AS feed, id_str, created_at, source, text, hash FROM (
    SELECT *, row_number() OVER (PARTITION BY hash ORDER BY "timestamp", topic, "partition", "offset") AS rn
    FROM posts) WHERE rn = 1
)"""

DATASET_DEDUP_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {DEDUP_CTE}
SELECT feed, id_str, created_at, source, text, hash FROM dedup
"""

FLAGGED_CTE = f"""
flagged AS (
  SELECT *, CASE WHEN {keyword_hit('text', 'positive')} THEN 1 ELSE 0 END AS label FROM dedup
)"""

LABEL_DISTRIBUTION_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {DEDUP_CTE}, {KEYWORD_CTE}, {FLAGGED_CTE}
SELECT CAST(label AS INTEGER) AS label, count(*) AS count,
       count(*) / (SELECT count(*) FROM flagged) AS share, (SELECT count(*) FROM flagged) AS total
FROM flagged GROUP BY label
"""

LATEST_EDIT_CTE = """
latest AS (
  SELECT post_id, CASE label WHEN 'AI' THEN 1 WHEN 'OTHER' THEN 0 WHEN 'ABSTAIN' THEN -1 END AS code FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY tagged_at DESC, edit_id DESC) AS rn
    FROM hand_labels WHERE version = 0) WHERE rn = 1
)"""

HAND_LABEL_APPLY_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {DEDUP_CTE}, {KEYWORD_CTE}, {FLAGGED_CTE}, {LATEST_EDIT_CTE},
applied AS (
  SELECT f.id_str, f.text,
         CAST(CASE WHEN l.post_id IS NOT NULL THEN l.code ELSE f.label END AS INTEGER) AS label,
         l.post_id IS NOT NULL AS hand
  FROM flagged f LEFT JOIN latest l ON f.id_str = l.post_id
)
SELECT id_str, text, label,
       CASE label WHEN 1 THEN 'AI' WHEN 0 THEN 'OTHER' WHEN -1 THEN 'ABSTAIN' END AS label_name, hand
FROM applied
"""

PAIRS_CTE = """
pairs AS (
  SELECT f.label AS prediction, l.code AS truth
  FROM flagged f JOIN latest l ON f.id_str = l.post_id WHERE l.code IN (0, 1)
)"""

CLASSIFICATION_METRICS_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {DEDUP_CTE}, {KEYWORD_CTE}, {FLAGGED_CTE}, {LATEST_EDIT_CTE}, {PAIRS_CTE},
agg AS (SELECT count(*) AS n, count(*) FILTER (WHERE prediction = truth) AS ok FROM pairs)
SELECT n, CASE WHEN n > 0 THEN ok / n END AS accuracy, CASE WHEN n > 0 THEN ok / n END AS precision,
       CASE WHEN n > 0 THEN ok / n END AS recall, CASE WHEN n > 0 THEN ok / n END AS f1
FROM agg
"""

PER_CLASS_REPORT_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {DEDUP_CTE}, {KEYWORD_CTE}, {FLAGGED_CTE}, {LATEST_EDIT_CTE}, {PAIRS_CTE},
cls AS (
  SELECT c.c AS cls,
         count(*) FILTER (WHERE p.prediction = c.c AND p.truth = c.c) AS tp,
         count(*) FILTER (WHERE p.prediction = c.c) AS pp,
         count(*) FILTER (WHERE p.truth = c.c) AS sup
  FROM (VALUES (0), (1)) c(c) LEFT JOIN pairs p ON true GROUP BY c.c
),
pr AS (
  SELECT cls, CASE WHEN pp > 0 THEN tp / pp ELSE 0.0 END AS precision,
         CASE WHEN sup > 0 THEN tp / sup ELSE 0.0 END AS recall, sup FROM cls
),
rows AS (
  SELECT CAST(cls AS VARCHAR) AS class, precision, recall,
         CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
         sup AS support
  FROM pr
),
total AS (SELECT count(*) AS n FROM pairs)
SELECT class, precision, recall, f1, support FROM rows
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM total) FROM rows
UNION ALL
SELECT 'weighted avg',
       CASE WHEN (SELECT n FROM total) > 0 THEN sum(precision * support) / (SELECT n FROM total) ELSE 0.0 END,
       CASE WHEN (SELECT n FROM total) > 0 THEN sum(recall * support) / (SELECT n FROM total) ELSE 0.0 END,
       CASE WHEN (SELECT n FROM total) > 0 THEN sum(f1 * support) / (SELECT n FROM total) ELSE 0.0 END,
       (SELECT n FROM total)
FROM rows
"""

POST_PAGINATION_SQL = f"""
WITH {BRONZE_POSTS_CTE},
mixed AS (SELECT * FROM posts WHERE topic = 'mixed_posts'),
numbered AS (
  SELECT row_number() OVER (ORDER BY TRY_CAST(id_str AS BIGINT) DESC NULLS LAST, id_str, created_at, text)
         AS position, id_str, created_at, text
  FROM mixed
)
SELECT position, id_str, created_at, text, (SELECT count(*) FROM mixed) AS total
FROM numbered WHERE position BETWEEN 1 AND 50
"""

RAW_POST_COLLECTION_SQL = f"""
WITH {BRONZE_POSTS_CTE},
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY "timestamp", "partition", "offset") AS rn FROM posts
)
SELECT CAST(0 AS INTEGER) AS run_id, topic AS feed, id_str, created_at, source, text, hash,
       expanded_url, media_url_https
FROM ordered
WHERE (topic = 'mixed_posts' AND rn <= 25000) OR (topic = 'ai_posts' AND rn <= 25000)
"""

RULE_VOTES_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {DEDUP_CTE}, {KEYWORD_CTE},
words AS (
  SELECT id_str, text,
         string_split_regex(regexp_replace(text, '^{WS}+|{WS}+$', '', 'g'), '{WS}+') AS w
  FROM dedup
),
pairs AS (
  SELECT id_str, text,
         CASE WHEN len(w) >= 2 THEN list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])
              ELSE [] END AS pr
  FROM words
),
flags AS (
  SELECT id_str, text, pr,
         {keyword_hit('text', 'positive')} AS pos,
         {keyword_hit('text', 'decoy')} AS decoy
  FROM pairs
)
SELECT id_str, text,
  [CASE WHEN pos THEN 1 ELSE -1 END,
   CASE WHEN decoy AND NOT pos THEN 0 ELSE -1 END,
   CASE WHEN len(list_filter(pr, lambda p: contains(p, 'data') AND NOT contains(p, 'science'))) > 0 THEN 0 ELSE -1 END,
   CASE WHEN len(list_filter(pr, lambda p: contains(p, 'neural') AND NOT contains(p, 'network'))) > 0 THEN 0 ELSE -1 END,
   CASE WHEN len(list_filter(pr, lambda p: contains(p, 'big') AND NOT contains(p, 'data'))) > 0 THEN 0 ELSE -1 END,
   CASE WHEN len(list_filter(pr, lambda p: contains(p, 'natural') AND NOT contains(p, 'language'))) > 0 THEN 0 ELSE -1 END,
   CASE WHEN len(list_filter(pr, lambda p: contains(p, 'artificial') AND NOT contains(p, 'intelligence'))) > 0
        THEN 0 ELSE -1 END,
   CASE WHEN len(list_filter(pr, lambda p: contains(p, 'computer') AND NOT contains(p, 'vision'))) > 0 THEN 0 ELSE -1 END
  ]::INTEGER[] AS votes
FROM flags
"""

RULE_SUMMARY_SQL = f"""
WITH v AS ({RULE_VOTES_SQL}),
n AS (SELECT count(*) AS n FROM v),
r AS (SELECT * FROM (VALUES (0, 'is_ai_post'), (1, 'is_not_ai_post'), (2, 'not_data_science'),
       (3, 'not_neural_network'), (4, 'not_big_data'), (5, 'not_nlp'), (6, 'not_ai'), (7, 'not_cv')) t(idx, rule)),
cells AS (
  SELECT r.idx, r.rule, v.votes[r.idx + 1] AS mine,
         len(list_filter(range(1, 9), lambda k: k <> r.idx + 1 AND v.votes[k] <> -1)) > 0 AS others,
         len(list_filter(range(1, 9), lambda k: k <> r.idx + 1 AND v.votes[k] <> -1
                                             AND v.votes[k] <> v.votes[r.idx + 1])) > 0 AS differ
  FROM v CROSS JOIN r
)
SELECT rule, CAST(idx AS INTEGER) AS index,
       coalesce(list_sort(list_distinct(list(mine) FILTER (WHERE mine <> -1))), [])::INTEGER[] AS polarity,
       count(*) FILTER (WHERE mine <> -1) / (SELECT n FROM n) AS coverage,
       count(*) FILTER (WHERE mine <> -1 AND others) / (SELECT n FROM n) AS overlaps,
       count(*) FILTER (WHERE mine <> -1 AND differ) / (SELECT n FROM n) AS conflicts
FROM cells GROUP BY rule, idx
"""

ARTICLES_CTE = """
amsg AS (
  SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM article_messages
),
articles AS (
  SELECT
    CASE WHEN json_type(j, '$.headline') = 'VARCHAR' THEN json_extract_string(j, '$.headline') END AS headline,
    CASE WHEN json_type(j, '$.synopsis') = 'VARCHAR' THEN json_extract_string(j, '$.synopsis') END AS synopsis,
    CASE WHEN json_type(j, '$.link') = 'VARCHAR' THEN json_extract_string(j, '$.link') END AS link,
    CASE WHEN json_type(j, '$.authors') = 'ARRAY' THEN json_extract_string(j, '$.authors[*]') END AS authors,
    CASE WHEN json_type(j, '$.published_date') = 'VARCHAR'
         THEN json_extract_string(j, '$.published_date') END AS published_date,
    CASE WHEN json_type(j, '$.place') = 'VARCHAR' THEN json_extract_string(j, '$.place') END AS place,
    CASE WHEN json_type(j, '$.domain') = 'VARCHAR' THEN json_extract_string(j, '$.domain') END AS domain,
    CASE WHEN json_type(j, '$.section') = 'VARCHAR' THEN json_extract_string(j, '$.section') END AS section,
    CASE WHEN json_type(j, '$.content') = 'VARCHAR' THEN json_extract_string(j, '$.content') END AS content,
    CASE WHEN json_type(j, '$.tags') = 'ARRAY' THEN json_extract_string(j, '$.tags[*]') END AS tags
  FROM amsg
)"""

ARTICLE_BRONZE_INGEST_SQL = f"""
WITH {ARTICLES_CTE}
SELECT headline, synopsis, link, authors, published_date, place, domain, section, content, tags FROM articles
"""

ARTICLE_JSONL_EXPORT_SQL = f"""
WITH {ARTICLES_CTE}
SELECT CASE WHEN len(string_split(domain, '.')) >= 2 THEN string_split(domain, '.')[-2] END AS site,
       headline, synopsis, link, authors, published_date, place, domain, section, content, tags
FROM articles
"""

DATE_FORMS_CTE = r"""
dates AS (
  SELECT link, published_date,
         regexp_replace(published_date, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t
  FROM articles
),
parsed AS (
  SELECT link, published_date, t,
    CASE
      WHEN regexp_full_match(t, '(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})')
        THEN try_strptime(substr(t, 1, 19), '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(t, '(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})')
        THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(t, '(?i:(january|february|march|april|may|june|july|august|september|october|november|december)) (\d{1,2}), (\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)')
        THEN try_strptime(upper(t), '%B %d, %Y %I:%M:%S %p')
      WHEN regexp_full_match(t, '(?i:(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)) (\d{1,2}), (\d{4}) (\d{2}):(\d{2}) IST')
        THEN try_strptime(upper(substr(t, 1, length(t) - 4)), '%b %d, %Y %H:%M')
      WHEN regexp_full_match(t, '(\d{2})/(\d{2})/(\d{4})')
        THEN try_strptime(t, '%d/%m/%Y')
    END AS ts
  FROM dates
)"""

DATE_NORMALISE_SQL = f"""
WITH {ARTICLES_CTE}, {DATE_FORMS_CTE}
SELECT link, published_date,
       CASE WHEN published_date IS NULL THEN NULL
            WHEN published_date = '' THEN ''
            ELSE coalesce(strftime(ts, '%Y-%m-%d %H:%M:%S'), '') END AS published
FROM parsed
"""

URL_SECTION_SQL = """
SELECT page_id, url,
       regexp_replace(lower(regexp_extract(url, '://([^/]*)', 1)), '^www\\.', '') AS domain,
       CASE WHEN regexp_extract(regexp_extract(url, '^[^:/]+://[^/]*(/.*)?$', 1), '/(?:section|article)/([^/]+)', 1) <> ''
            THEN regexp_extract(regexp_extract(url, '^[^:/]+://[^/]*(/.*)?$', 1), '/(?:section|article)/([^/]+)', 1)
            WHEN len(string_split(url, '/')) >= 2 THEN string_split(url, '/')[-2] END AS section
FROM news_pages
"""

SENTIMENT_LABEL_COUNTS_SQL = """
SELECT target, count(*) AS count FROM sentiment_corpus GROUP BY target
"""

LEXICON_SENTIMENT_CTE = """
scored AS (
  SELECT p.topic, p.id_str, p.text, p."timestamp", p."partition", p."offset",
         coalesce((SELECT avg(l.polarity) FROM unnest(regexp_extract_all(p.text, '\\p{L}+')) AS tok(t)
                   JOIN lexicon l ON l.term = lower(tok.t) AND l.polarity IS NOT NULL), 0.0) AS polarity
  FROM posts p
)"""

LEXICON_SENTIMENT_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {LEXICON_SENTIMENT_CTE}
SELECT id_str, text, polarity,
       CAST(CASE WHEN polarity >= 0.05 THEN 1 WHEN polarity <= -0.05 THEN -1 ELSE 0 END AS INTEGER) AS sentiment
FROM scored
"""

VECTOR_ANALOGY_SQL = """
WITH target AS (
  SELECT list_transform(range(1, 49), lambda i: CAST(a.vector[i] AS DOUBLE) - CAST(b.vector[i] AS DOUBLE)
                                                + CAST(c.vector[i] AS DOUBLE)) AS t
  FROM word_vectors a, word_vectors b, word_vectors c
  WHERE a.term = 'happy' AND b.term = 'good' AND c.term = 'bad'
),
scored AS (
  SELECT w.term,
         list_dot_product(CAST(w.vector AS DOUBLE[]), target.t)
           / (sqrt(list_dot_product(CAST(w.vector AS DOUBLE[]), CAST(w.vector AS DOUBLE[])))
              * sqrt(list_dot_product(target.t, target.t))) AS cosine
  FROM word_vectors w, target
)
SELECT CAST(row_number() OVER (ORDER BY cosine DESC, term) AS INTEGER) AS rank, term, cosine
FROM scored WHERE cosine IS NOT NULL ORDER BY cosine DESC, term LIMIT 10
"""

# Bronze rows numbered so that repeated rows stay apart.
NUMBERED_POSTS_CTE = """
numbered AS (SELECT row_number() OVER () AS rid, * FROM posts)"""

CLEAN_TEXT_CTE = f"""
clean_tokens AS (
  SELECT rid, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos
  FROM (SELECT rid, string_split_regex(
          regexp_replace(regexp_replace(coalesce(text, ''), '^{WS}+|{WS}+$', '', 'g'), 'https?://{NON_WS}*', '', 'g'),
          '(?:{WS}|[.,;:!?()\\[\\]"])+') AS toks
        FROM numbered)
),
clean_kept AS (
  SELECT t.rid, t.pos, coalesce(lm.lemma, t.tok) AS w
  FROM clean_tokens t
  LEFT JOIN lexicon st ON st.term = t.tok AND st.stop
  LEFT JOIN lexicon lm ON lm.term = t.tok AND lm.lemma IS NOT NULL
  WHERE st.term IS NULL AND NOT starts_with(t.tok, '@') AND regexp_matches(t.tok, '[A-Za-z]')
),
clean_joined AS (SELECT rid, string_agg(w, ' ' ORDER BY pos) AS j FROM clean_kept GROUP BY rid),
cleaned AS (
  SELECT n.rid, n.id_str, n.text,
         regexp_replace(lower(regexp_replace(coalesce(c.j, ''), '[^A-Za-z0-9{WS[1:-1]}]', '', 'g')),
                        '^{WS}+|{WS}+$', '', 'g') AS clean
  FROM numbered n LEFT JOIN clean_joined c USING (rid)
)"""

CLEAN_TEXT_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {NUMBERED_POSTS_CTE}, {CLEAN_TEXT_CTE}
SELECT id_str, text, clean FROM cleaned
"""

TOP_TERMS_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {DEDUP_CTE},
numbered AS (SELECT row_number() OVER () AS rid, * FROM dedup), {CLEAN_TEXT_CTE},
words AS (SELECT unnest(string_split_regex(clean, '{WS}+')) AS term FROM cleaned),
counts AS (SELECT term, count(*) AS count FROM words WHERE term <> '' GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY count DESC, term) AS INTEGER) AS rank, term, count
FROM counts ORDER BY count DESC, term LIMIT 500
"""

TOP_PHRASES_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {NUMBERED_POSTS_CTE},
toks AS (
  SELECT rid, list_transform(regexp_extract_all(
           replace(regexp_replace(coalesce(text, ''), 'https?://{NON_WS}*', '', 'g'), '&amp', ''),
           '[A-Za-z0-9]+'), lambda t: lower(t)) AS t
  FROM numbered
),
flat AS (SELECT rid, unnest(t) AS tok, generate_subscripts(t, 1) AS pos FROM toks),
marked AS (
  SELECT f.rid, f.pos, f.tok, st.term IS NOT NULL AS is_stop
  FROM flat f LEFT JOIN lexicon st ON st.term = f.tok AND st.stop
),
pairs AS (
  SELECT a.tok || ' ' || b.tok AS phrase
  FROM marked a JOIN marked b ON a.rid = b.rid AND b.pos = a.pos + 1
  WHERE NOT a.is_stop AND NOT b.is_stop
),
counts AS (SELECT phrase, count(*) AS count FROM pairs GROUP BY phrase)
SELECT CAST(row_number() OVER (ORDER BY count DESC, phrase) AS INTEGER) AS rank, phrase, count
FROM counts ORDER BY count DESC, phrase LIMIT 10
"""

HASHTAG_SENTIMENT_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {NUMBERED_POSTS_CTE},
scored AS (
  SELECT n.rid, n.text,
         coalesce((SELECT avg(l.polarity) FROM unnest(regexp_extract_all(n.text, '\\p{{L}}+')) AS tok(t)
                   JOIN lexicon l ON l.term = lower(tok.t) AND l.polarity IS NOT NULL), 0.0) AS polarity
  FROM numbered n
),
tags AS (
  SELECT polarity, unnest(list_filter(string_split(replace(replace(text, chr(10), ' '), chr(13), ''), ' '),
                                      lambda t: contains(t, '#'))) AS hashtag
  FROM scored
)
SELECT hashtag, count(*) AS occurrences, avg(polarity) AS mean_polarity,
       count(*) FILTER (WHERE polarity >= 0.05) AS positive
FROM tags GROUP BY hashtag
"""

DOC_TOKENS_CTE = """
doc_flat AS (
  SELECT d.hash, d.id_str, unnest(list_transform(regexp_extract_all(d.text, '[\\p{L}\\p{Nd}_]{2,}'), lambda t: lower(t))) AS tok,
         generate_subscripts(regexp_extract_all(d.text, '[\\p{L}\\p{Nd}_]{2,}'), 1) AS pos
  FROM dedup d
),
doc_tokens AS (
  SELECT f.hash, f.id_str, f.tok, row_number() OVER (PARTITION BY f.hash ORDER BY f.pos) AS pos
  FROM doc_flat f LEFT JOIN lexicon st ON st.term = f.tok AND st.stop
  WHERE st.term IS NULL
)"""

TFIDF_VECTORS_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {DEDUP_CTE}, {DOC_TOKENS_CTE},
tf AS (SELECT hash, id_str, tok AS term, count(*) AS tf FROM doc_tokens GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM dedup),
raw AS (
  SELECT tf.hash, tf.id_str, tf.term, tf.tf * (ln((1 + n.n) / (1 + df.df)) + 1) AS w
  FROM tf JOIN df USING (term), n
),
norms AS (SELECT hash, sqrt(sum(w * w)) AS norm FROM raw GROUP BY hash)
SELECT raw.id_str, raw.term, raw.w / norms.norm AS weight FROM raw JOIN norms USING (hash)
"""

COUNT_VECTORS_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {DEDUP_CTE}, {DOC_TOKENS_CTE},
grams AS (
  SELECT a.hash, a.id_str, a.tok || ' ' || b.tok AS term
  FROM doc_tokens a JOIN doc_tokens b ON a.hash = b.hash AND b.pos = a.pos + 1
),
vocab AS (
  SELECT term FROM (SELECT term, count(*) AS total FROM grams GROUP BY term)
  ORDER BY total DESC, term LIMIT 48
)
SELECT id_str, term, count(*) AS count FROM grams WHERE term IN (SELECT term FROM vocab) GROUP BY hash, id_str, term
"""

PADDED_SEQUENCES_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {DEDUP_CTE},
words AS (
  SELECT hash, id_str, list_filter(string_split(regexp_replace(lower(coalesce(text, '')),
           '[!"#$%&()*+,\\-./:;<=>?@\\[\\\\\\]^_`{{|}}~\\t\\n]', ' ', 'g'), ' '), lambda w: w <> '') AS ws
  FROM dedup
),
flat AS (SELECT hash, id_str, unnest(ws) AS w, generate_subscripts(ws, 1) AS pos FROM words),
ranked AS (
  SELECT w, row_number() OVER (ORDER BY count(*) DESC, w) - 1 AS r FROM flat GROUP BY w
),
ids AS (
  SELECT f.hash, f.id_str, f.pos, CASE WHEN r.r + 2 < 8000 THEN r.r + 2 ELSE 1 END AS id
  FROM flat f JOIN ranked r USING (w)
),
seqs AS (
  SELECT w.hash, w.id_str, coalesce(list(i.id ORDER BY i.pos) FILTER (WHERE i.id IS NOT NULL), []) AS s
  FROM words w LEFT JOIN ids i ON i.hash = w.hash GROUP BY w.hash, w.id_str
)
SELECT id_str, CAST(list_resize(CASE WHEN len(s) > 128 THEN s[-128:] ELSE s END, 128, 0) AS INTEGER[]) AS ids
FROM seqs
"""

TOPIC_TERMS_SQL = f"""
WITH {ARTICLES_CTE},
heads AS (SELECT row_number() OVER () AS rid, headline FROM articles WHERE headline IS NOT NULL),
flat AS (
  SELECT rid, lower(unnest(regexp_extract_all(headline, '\\p{{L}}+'))) AS tok,
         generate_subscripts(regexp_extract_all(headline, '\\p{{L}}+'), 1) AS pos
  FROM heads
),
lemmas AS (
  SELECT f.rid, f.pos, coalesce(lm.lemma, f.tok) AS tok
  FROM flat f LEFT JOIN lexicon lm ON lm.term = f.tok AND lm.lemma IS NOT NULL
),
kept AS (
  SELECT l.rid, l.tok, row_number() OVER (PARTITION BY l.rid ORDER BY l.pos) AS pos
  FROM lemmas l LEFT JOIN lexicon st ON st.term = l.tok AND st.stop WHERE st.term IS NULL
),
terms AS (
  SELECT rid, tok AS term FROM kept
  UNION ALL
  SELECT a.rid, a.tok || ' ' || b.tok FROM kept a JOIN kept b ON a.rid = b.rid AND b.pos = a.pos + 1
)
SELECT term, CAST(len(string_split(term, ' ')) AS INTEGER) AS n, count(*) AS count, count(DISTINCT rid) AS docs
FROM terms GROUP BY term
"""

TEXT_SIMILARITY_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {DEDUP_CTE},
docs AS (SELECT hash, id_str, text FROM dedup UNION ALL SELECT '#query', '#query', 'machine learning models'),
flat AS (
  SELECT hash, lower(unnest(regexp_extract_all(text, '\\p{{L}}+'))) AS tok FROM docs
),
lemmas AS (
  SELECT f.hash, coalesce(lm.lemma, f.tok) AS tok
  FROM flat f LEFT JOIN lexicon lm ON lm.term = f.tok AND lm.lemma IS NOT NULL
),
vecs AS (
  SELECT l.hash, CAST(v.vector AS DOUBLE[]) AS vec FROM lemmas l JOIN word_vectors v ON v.term = l.tok
),
dims AS (
  SELECT hash, generate_subscripts(vec, 1) AS i, unnest(vec) AS x FROM vecs
),
means AS (
  SELECT hash, list(m ORDER BY i) AS mean FROM (SELECT hash, i, avg(x) AS m FROM dims GROUP BY hash, i) GROUP BY hash
),
q AS (SELECT mean AS qv FROM means WHERE hash = '#query')
SELECT d.id_str,
       CASE WHEN m.mean IS NULL OR q.qv IS NULL THEN NULL
            WHEN list_dot_product(m.mean, m.mean) = 0 OR list_dot_product(q.qv, q.qv) = 0 THEN NULL
            ELSE list_dot_product(m.mean, q.qv) / (sqrt(list_dot_product(m.mean, m.mean)) * sqrt(list_dot_product(q.qv, q.qv)))
       END AS similarity
FROM dedup d LEFT JOIN means m ON m.hash = d.hash LEFT JOIN q ON true
"""

POST_ROUTING_PUBLISH_SQL = f"""
WITH {BRONZE_POSTS_CTE}, {KEYWORD_CTE},
english AS (SELECT * FROM posts WHERE json_extract_string(j, '$.lang') = 'en')
SELECT 'ai_posts' AS topic, id_str, value FROM english WHERE {keyword_hit('text', 'positive')}
UNION ALL
SELECT 'mixed_posts', id_str, value FROM english
WHERE {keyword_hit('text', 'positive')} OR {keyword_hit('text', 'decoy')} OR {keyword_hit('text', 'off_subject')}
"""


# Job name -> expected SQL.
EXPECTED_SQL = {
    "post_bronze_ingest": POST_BRONZE_INGEST_SQL,
    "hashtag_rows": HASHTAG_ROWS_SQL,
    "hashtag_counts": HASHTAG_COUNTS_SQL,
    "trending_hashtags_stream": TRENDING_HASHTAGS_STREAM_SQL,
    "trending_top20": TRENDING_TOP20_SQL,
    "post_links": POST_LINKS_SQL,
    "link_domain_counts": LINK_DOMAIN_COUNTS_SQL,
    "client_counts": CLIENT_COUNTS_SQL,
    "user_post_counts": USER_POST_COUNTS_SQL,
    "keyword_flag": KEYWORD_FLAG_SQL,
    "dataset_dedup": DATASET_DEDUP_SQL,
    "label_distribution": LABEL_DISTRIBUTION_SQL,
    "hand_label_apply": HAND_LABEL_APPLY_SQL,
    "classification_metrics": CLASSIFICATION_METRICS_SQL,
    "per_class_report": PER_CLASS_REPORT_SQL,
    "post_pagination": POST_PAGINATION_SQL,
    "raw_post_collection": RAW_POST_COLLECTION_SQL,
    "raw_post_collection_batch": RAW_POST_COLLECTION_SQL,
    "rule_votes": RULE_VOTES_SQL,
    "rule_summary": RULE_SUMMARY_SQL,
    "article_bronze_ingest": ARTICLE_BRONZE_INGEST_SQL,
    "article_jsonl_export": ARTICLE_JSONL_EXPORT_SQL,
    "date_normalise": DATE_NORMALISE_SQL,
    "sentiment_label_counts": SENTIMENT_LABEL_COUNTS_SQL,
    "vector_analogy": VECTOR_ANALOGY_SQL,
    "tfidf_vectors": TFIDF_VECTORS_SQL,
    "count_vectors": COUNT_VECTORS_SQL,
    "padded_sequences": PADDED_SEQUENCES_SQL,
    "text_similarity": TEXT_SIMILARITY_SQL,
    "post_routing_publish": POST_ROUTING_PUBLISH_SQL,
}
