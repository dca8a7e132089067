WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents),
starts AS (
  SELECT doc_id, words, unnest(generate_series(1, greatest(len(words) - 2, 1))) AS start
  FROM split WHERE len(words) > 0),
shingles AS (
  SELECT DISTINCT doc_id, array_to_string(words[start:start + 2], ' ') AS shingle FROM starts),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
common AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS overlap
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
  SELECT one, other FROM common JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
  WHERE 100 * overlap >= 90 * (a.size + b.size - overlap)),
reached(doc_id, member) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT doc_id, other FROM reached JOIN links ON member = one)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(member) AS component_id,
  count(*) AS component_size
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
