WITH texts AS (
  SELECT 'document' AS kind, doc_id AS id, text FROM documents
  UNION ALL SELECT 'item', item_id, text FROM benchmark),
split AS (
  SELECT kind, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts),
widths AS (
  SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE kind = 'item' AND len(words) > 0),
starts AS (
  SELECT kind, id, words, width, unnest(generate_series(1, len(words) - width + 1)) AS start
  FROM split JOIN widths ON kind = 'document' OR width = least(len(words), 13)),
runs AS (
  SELECT kind, id, start, width, array_to_string(words[start:start + width - 1], ' ') AS run
  FROM starts),
hits AS (
  SELECT d.id, CAST(i.id AS VARCHAR) AS item, unnest(range(d.start, d.start + d.width)) AS place
  FROM runs d JOIN runs i USING (run) WHERE d.kind = 'document' AND i.kind = 'item'),
totals AS (
  SELECT id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item)) AS items
  FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
  coalesce(len(items), 0) AS n_items,
  sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
  coalesce(20 * hit >= len(words), false) AS contaminated
FROM split LEFT JOIN totals USING (id) WHERE kind = 'document'
