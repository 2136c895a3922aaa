"""DuckDB SQL reference implementation of the counts used by the base quality rules."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

BASE_COUNTS_SQL = f"""
    WITH split AS (
        SELECT doc_id, text, regexp_extract_all(text, {_WORD_PATTERN}) AS words,
               [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
        FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
    windows AS (
        SELECT doc_id, place,
               list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
        FROM placed),
    repeated AS (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place) AS n_repeat_words
        FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated) GROUP BY doc_id),
    counts AS (
        SELECT doc_id, len(words) AS n_words,
               length(regexp_replace(text, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
               len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
               len(lines) - len(list_distinct(lines)) AS n_dup_lines,
               coalesce(n_repeat_words, 0) AS n_repeat_words
        FROM split LEFT JOIN covered USING (doc_id))
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed FROM counts"""
