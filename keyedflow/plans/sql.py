"""DuckDB building blocks shared by the test SQL of the jobs.

They restate the line rules in DuckDB's dialect: the word split (cut at
single spaces, trailing empty pieces dropped) and the strict integer parse.
"""

# Words of a line ``{v}``, in DuckDB.
SPLIT_WORDS_SQL = (
    "CASE WHEN {v} = '' THEN [''] WHEN rtrim({v}, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim({v}, ' '), ' ') END"
)

# Strict integer value of text ``{v}`` as ``{t}``, in DuckDB.
STRICT_INT_SQL = "CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS {t}) END"


def words_sql(v: str) -> str:
    return SPLIT_WORDS_SQL.format(v=v)


def strict_sql(v: str, t: str) -> str:
    return STRICT_INT_SQL.format(v=v, t=t)


# Every sensor line with its parse: seq, value, id, ts, vc and reason (null when good).
PARSED_LINES_SQL = f"""
WITH _w AS (SELECT seq, value, {words_sql('value')} AS w FROM sensor_lines),
_p AS (SELECT seq, value, len(w) AS n, w[1] AS id,
              {strict_sql('w[2]', 'BIGINT')} AS ts, {strict_sql('w[3]', 'INTEGER')} AS vc FROM _w)
SELECT seq, value, id, ts, vc,
       CASE WHEN n < 3 THEN 'too_few_fields' WHEN ts IS NULL THEN 'bad_ts'
            WHEN vc IS NULL THEN 'bad_vc' END AS reason
FROM _p
"""

# Good readings of the sensor lines: seq, id, ts, vc.
READINGS_SQL = f"SELECT seq, id, ts, vc FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL"

# Words of the word lines: seq, pos, word.
LINE_WORDS_SQL = f"""
WITH _w AS (SELECT seq, {words_sql('value')} AS ws FROM word_lines)
SELECT seq, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos, unnest(ws) AS word FROM _w
"""

# Words of the documents: doc_id, line_no, pos, word.
DOCUMENT_WORDS_SQL = f"""
WITH _d AS (SELECT doc_id, string_split(text, chr(10)) AS ls FROM documents WHERE text IS NOT NULL),
_l AS (SELECT doc_id, generate_subscripts(ls, 1) - 1 AS line_no, unnest(ls) AS l FROM _d),
_w AS (SELECT doc_id, line_no, {words_sql('l')} AS ws FROM _l)
SELECT doc_id, CAST(line_no AS INTEGER) AS line_no,
       CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos, unnest(ws) AS word
FROM _w
"""
