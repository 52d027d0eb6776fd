-- Documents per source, order of the five filters and step, with every order's counts taken afresh from the documents.
WITH RECURSIVE words AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), firsts AS (
  SELECT text, min(doc_id) AS first_id FROM words GROUP BY text
), failures AS (
  SELECT w.part, l.quality IS NOT DISTINCT FROM 1 AS good, l.toxic IS NOT DISTINCT FROM 1 AS toxic,
    (CASE WHEN len(w.words) < 200 THEN 'A' ELSE '' END)
    || (CASE WHEN 100 * len(list_distinct(w.words)) < 50 * len(w.words) THEN 'B' ELSE '' END)
    || (CASE WHEN 100 * length(regexp_replace(w.text, '[^A-Z]', '', 'g')) > 2 * length(w.text) THEN 'C' ELSE '' END)
    || (CASE WHEN regexp_matches(w.text, '[#$%&*|]') THEN 'D' ELSE '' END)
    || (CASE WHEN w.doc_id > f.first_id THEN 'E' ELSE '' END) AS failed
  FROM words w JOIN firsts f ON w.text = f.text LEFT JOIN labels l ON l.doc_id = w.doc_id
), cells AS (
  SELECT part, failed, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic FROM failures GROUP BY part, failed
), orders AS (
  SELECT '' AS filter_order
  UNION ALL
  SELECT filter_order || letter FROM orders, (VALUES ('A'), ('B'), ('C'), ('D'), ('E')) AS filters(letter)
  WHERE NOT contains(filter_order, letter)
), steps AS (
  SELECT filter_order, step, filter_order[step] AS letter, filter_order[1:step - 1] AS earlier
  FROM orders, range(1, 6) AS places(step) WHERE length(filter_order) = 5
), counts AS (
  SELECT c.part, s.filter_order, s.step::INT AS step, s.letter,
    sum(n) FILTER (translate(failed, earlier || letter, '') = failed) AS kept,
    sum(n) FILTER (contains(failed, letter) AND translate(failed, earlier, '') = failed) AS removed,
    sum(n) FILTER (contains(failed, letter) AND translate(failed, earlier, '') != failed) AS redundant,
    sum(n) FILTER (failed = letter) AS unique_fails,
    sum(good) FILTER (contains(failed, letter) AND translate(failed, earlier, '') = failed) AS good_lost,
    sum(toxic) FILTER (contains(failed, letter) AND translate(failed, earlier, '') = failed) AS toxic_lost
  FROM cells c, steps s GROUP BY ALL
)
SELECT part, filter_order, step, coalesce(kept, 0)::BIGINT AS kept, coalesce(removed, 0)::BIGINT AS removed,
  coalesce(redundant, 0)::BIGINT AS redundant, coalesce(unique_fails, 0)::BIGINT AS unique_fails,
  coalesce(good_lost, 0)::BIGINT AS good_lost, coalesce(toxic_lost, 0)::BIGINT AS toxic_lost,
  coalesce(sum(removed) OVER (PARTITION BY part, letter), 0)::BIGINT AS shapley
FROM counts
