-- The base counts of document_quality; the verdict of the line model cannot be stated in SQL.
WITH texts AS (
  SELECT doc_id, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
triples AS (
  SELECT doc_id, place, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS triple
  FROM words WINDOW later AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
  SELECT doc_id, place FROM triples WHERE triple IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
repeats AS (
  SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
  FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS covered FROM repeated) GROUP BY doc_id),
duplicates AS (
  SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
  FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
  WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id),
counts AS (
  SELECT doc_id, len(words) AS n_words,
         length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
         length(regexp_replace(text, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
         coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
  FROM texts LEFT JOIN duplicates USING (doc_id) LEFT JOIN repeats USING (doc_id))
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM counts
