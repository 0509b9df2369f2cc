"""Reference SQL of the jobs whose result SQL can state, for DuckDB.

Each constant computes, over the landing area's tables registered as views
under their own names, what the job of the same name returns.  The SQL is
written independently of the Spark plans, straight from the definitions of
the results (row-at-a-time where that is simplest), so comparing the two
checks the Spark implementation.  Jobs with approximate results, side
effects or open-ended output have no entry.
"""

from __future__ import annotations

# Characters stripped as white space (Python's str.strip on Latin-1 text).
WS = ("(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) "
      "|| chr(30) || chr(31) || chr(133) || chr(160))")

# ---------------------------------------------------------------- shared CTEs

LINES_CTE = f"""
raw_lines AS (
  SELECT file_id, line_no, min(client_id) AS client_id, any_value(line) AS line
  FROM landing_line GROUP BY file_id, line_no
),
decoded AS (
  SELECT file_id, line_no, client_id, octet_length(line) AS nbytes,
    array_to_string(list_transform(range(0, octet_length(line)),
      lambda i: chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)), '') AS text
  FROM raw_lines
),
widths AS (
  SELECT file_id, arg_min(nbytes, line_no) AS width FROM decoded WHERE nbytes > 0 GROUP BY file_id
),
lines AS (
  SELECT d.file_id, d.line_no, d.client_id,
    CASE WHEN w.width = 170 THEN substr(d.text, 1, 2) || substr(d.text, 5) ELSE d.text END AS line
  FROM decoded d JOIN widths w USING (file_id)
  WHERE d.nbytes > 0 AND w.width IN (168, 170)
)"""


def _numbered(name: str, source: str) -> str:
    """CTE ``name``: family lines of ``source`` (with key k) numbered into records."""
    return f"""
{name}_prev AS (
  SELECT *, lag(k) OVER (PARTITION BY file_id ORDER BY line_no) AS prev_k FROM {source}
),
{name} AS (
  SELECT *, sum(CASE WHEN k <= prev_k THEN 1 ELSE 0 END)
    OVER (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS record
  FROM {name}_prev
)"""


def _pivot(source: str, keys: list[str], prefix: str = "seg_") -> str:
    segs = ",\n    ".join(
        f"coalesce(max(CASE WHEN k = {int(k)} THEN line END), '') AS {prefix}{k}" for k in keys)
    return f"""SELECT min(client_id) AS client_id, file_id, record,
    {segs}
  FROM {source} GROUP BY file_id, record"""


DRAFT_KEYS = [str(i) for i in range(8)]
SMS_KEYS = ["22200", "22210", "22220", "22225", "22226", "22230", "22250", "22260", "22261",
            "22280", "22281", "22282"]

RECORDS_CTE = LINES_CTE + """,
draft_lines AS (
  SELECT file_id, line_no, client_id, line, CAST(substr(line, 4, 1) AS INTEGER) AS k FROM lines
  WHERE substr(line, 1, 2) IN ('05', '06', '07', '25', '26', '27')
    AND substr(line, 4, 1) IN ('0', '1', '2', '3', '4', '5', '6', '7')
),
sms_all AS (
  SELECT file_id, line_no, client_id, line, substr(line, 36, 5) AS kt FROM lines
  WHERE substr(line, 1, 2) = '33' AND substr(line, 4, 1) = '0'
    AND substr(line, 17, 10) = 'SMSRAWDATA' AND substr(line, 35, 3) = 'V22'
),
sms_lines AS (
  SELECT file_id, line_no, client_id, line, CAST(kt AS INTEGER) AS k FROM sms_all
  WHERE regexp_full_match(kt, '[0-9]{5}')
),
vss_lines AS (
  SELECT file_id, line_no, client_id, line, CAST(substr(line, 4, 1) AS INTEGER) AS k FROM lines
  WHERE substr(line, 1, 2) = '46' AND substr(line, 4, 1) IN ('0', '1')
),""" + _numbered("draft_numbered", "draft_lines") + "," + _numbered(
    "sms_numbered", "sms_lines") + "," + _numbered("vss_numbered", "vss_lines") + f""",
draft_records AS (
  {_pivot("draft_numbered", DRAFT_KEYS)}
),
sms_records AS (
  {_pivot("sms_numbered", SMS_KEYS)}
),
vss_all AS (
  {_pivot("vss_numbered", ["0", "1"])}
),
vss_records AS (
  SELECT client_id, file_id, record, substr(seg_0, 61, 3) AS vss_type, seg_0, seg_1 FROM vss_all
  WHERE substr(seg_0, 64, 2) = '  ' AND substr(seg_0, 61, 3) IN ('110', '120', '130', '140')
),
registry AS (
  SELECT file_id, min(file_processing_date) AS fd, min(file_type) AS file_type
  FROM file_control GROUP BY file_id
)"""

# One row per record and layout field of drafts, messages and settlement
# reports: the raw slice and its typed values (v_str, v_int, v_num, v_date).
FIELDS_CTE = RECORDS_CTE + f""",
layout AS (
  SELECT DISTINCT type_record, tcsn, column_name, position, length, column_type, date_format,
    secondary_identifier, secondary_identifier_pos, secondary_identifier_len, float_decimals
  FROM field_layout
),
field_slices AS (
  SELECT 'draft' AS family, r.client_id, r.file_id, r.record, NULL AS vss_type, f.*,
    CASE f.tcsn WHEN '0' THEN r.seg_0 WHEN '1' THEN r.seg_1 WHEN '2' THEN r.seg_2
      WHEN '3' THEN r.seg_3 WHEN '4' THEN r.seg_4 WHEN '5' THEN r.seg_5 WHEN '6' THEN r.seg_6
      WHEN '7' THEN r.seg_7 END AS seg
  FROM draft_records r, layout f WHERE f.type_record = 'draft'
  UNION ALL
  SELECT 'sms', r.client_id, r.file_id, r.record, NULL, f.*,
    CASE substr(f.secondary_identifier, 2)
      WHEN '22200' THEN r.seg_22200 WHEN '22210' THEN r.seg_22210 WHEN '22220' THEN r.seg_22220
      WHEN '22225' THEN r.seg_22225 WHEN '22226' THEN r.seg_22226 WHEN '22230' THEN r.seg_22230
      WHEN '22250' THEN r.seg_22250 WHEN '22260' THEN r.seg_22260 WHEN '22261' THEN r.seg_22261
      WHEN '22280' THEN r.seg_22280 WHEN '22281' THEN r.seg_22281 WHEN '22282' THEN r.seg_22282
      ELSE '' END
  FROM sms_records r, layout f
  WHERE f.type_record = 'sms' AND coalesce(f.secondary_identifier, '') <> 'V22000'
  UNION ALL
  SELECT 'vss', r.client_id, r.file_id, r.record, r.vss_type, f.*,
    CASE f.tcsn WHEN '0' THEN r.seg_0 WHEN '1' THEN r.seg_1 END
  FROM vss_records r, layout f WHERE f.type_record = 'vss_' || r.vss_type
),
field_raw AS (
  SELECT s.*,
    CASE
      WHEN family = 'sms' THEN substr(seg, position, length)
      WHEN coalesce(secondary_identifier, '') <> ''
        AND substr(seg, secondary_identifier_pos,
                   coalesce(secondary_identifier_len, length(secondary_identifier)))
            IS DISTINCT FROM secondary_identifier THEN ''
      ELSE substr(seg, position, length) END AS raw,
    g.fd, g.file_type
  FROM field_slices s LEFT JOIN registry g USING (file_id)
),
field_text AS (
  SELECT *, trim(raw, {WS}) AS s,
    trim(translate(raw, '{{}}ABCDEFGHIJKLMNOPQR', '00123456789123456789'), {WS}) AS z
  FROM field_raw
),
field_parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(s, '[0-9]{{4}}') THEN
      try_strptime(CAST(year(fd) AS VARCHAR) || s, '%Y%m%d')::DATE END AS mmdd,
    CASE WHEN regexp_full_match(s, '[0-9]{{4}}') AND CAST(substr(s, 2, 3) AS INTEGER) BETWEEN 1 AND 366
      THEN make_date(
        CASE WHEN ((year(fd) % 100) // 10) * 10 + CAST(substr(s, 1, 1) AS INTEGER) <= 68
          THEN 2000 ELSE 1900 END + ((year(fd) % 100) // 10) * 10 + CAST(substr(s, 1, 1) AS INTEGER),
        1, 1) + (CAST(substr(s, 2, 3) AS INTEGER) - 1) END AS yddd
  FROM field_text
),
fields AS (
  SELECT family, client_id, file_id, record, vss_type, column_name, column_type, raw, fd,
    file_type,
    CASE WHEN column_type = 'str' THEN CASE WHEN s = '' THEN ' ' ELSE s END END AS v_str,
    CASE WHEN column_type = 'int' AND regexp_full_match(s, '[+-]?[0-9]{{1,18}}')
      THEN CAST(s AS BIGINT) END AS v_int,
    CASE WHEN column_type = 'float' AND regexp_full_match(z, '[0-9]{{1,18}}')
      THEN CAST(CAST(z AS DECIMAL(38, 0)) / power(10, float_decimals) AS DECIMAL(18, 2)) END AS v_num,
    CASE WHEN column_type <> 'date' THEN NULL
      WHEN date_format = '%Y%m%d' THEN
        CASE WHEN regexp_full_match(s, '[0-9]{{8}}') THEN try_strptime(s, '%Y%m%d')::DATE END
      WHEN date_format = '!MMDD' THEN
        CASE WHEN mmdd > fd THEN CAST(mmdd - INTERVAL 1 YEAR AS DATE) ELSE mmdd END
      WHEN date_format = '!YDDD' THEN
        CASE WHEN yddd > fd THEN CAST(yddd - INTERVAL 10 YEAR AS DATE) ELSE yddd END
      WHEN date_format = '!YYYYDDD' THEN
        CASE WHEN regexp_full_match(s, '[0-9]{{5,7}}')
          AND CAST(substr(s, 5) AS INTEGER) BETWEEN 1 AND 366
          AND CAST(substr(s, 1, 4) AS INTEGER) >= 1
        THEN make_date(CAST(substr(s, 1, 4) AS INTEGER), 1, 1) + (CAST(substr(s, 5) AS INTEGER) - 1)
        END
      END AS v_date
  FROM field_parts
)"""


def _pick(family: str, column: str, value: str = "v_str", alias: str | None = None) -> str:
    literal = column.replace("'", "''")
    return (f"max(CASE WHEN family = '{family}' AND column_name = '{literal}' "
            f"THEN {value} END) AS \"{alias or column}\"")


def _wide(family: str, picks: list[tuple[str, str]], extra: str = "") -> str:
    """One row per record of a family with the picked typed fields."""
    cols = ",\n    ".join(_pick(family, c, v) for c, v in picks)
    return f"""SELECT client_id, file_id, record, min(fd) AS fd, min(file_type) AS file_type{extra},
    {cols}
  FROM fields WHERE family = '{family}' GROUP BY client_id, file_id, record"""


DRAFT_WIDE_CTE = FIELDS_CTE + f""",
drafts AS (
  {_wide("draft", [
      ("draft_code", "v_str"), ("draft_code_qualifier_0", "v_int"), ("account_number", "v_str"),
      ("account_reference_number_acquiring_identifier", "v_int"), ("purchase_date", "v_date"),
      ("central_processing_date", "v_date"), ("source_amount", "v_num"),
      ("source_currency_code", "v_str"), ("merchant_country_code", "v_str"),
      ("merchant_category_code", "v_int"), ("usage_code", "v_int"),
      ("authorization_code", "v_str"),
      ("business_format_code_cr", "v_str"), ("business_format_code_fl", "v_str"),
      ("business_format_code_ft", "v_str"), ("business_format_code_df", "v_str"),
      ("business_format_code_pd", "v_str"), ("business_format_code_sd", "v_str"),
      ("business_format_code_sp", "v_str"),
      ("business_application_id_cr", "v_str"), ("business_application_id_fl", "v_str"),
      ("business_application_id_ft", "v_str"),
      ("type_of_purchase_fl", "v_str"), ("type_of_purchase_ft", "v_str"),
      ("message_reason_code_df", "v_str"), ("message_reason_code_sd", "v_str"),
      ("message_reason_code_sp", "v_str"),
      ("network_identification_code_df", "v_str"), ("network_identification_code_sd", "v_str"),
      ("network_identification_code_sp", "v_str"),
      ("surcharge_amount_df", "v_num"), ("surcharge_amount_sd", "v_num"),
      ("surcharge_amount_sp", "v_num"),
  ])}
),
messages AS (
  {_wide("sms", [
      ("issuer_acquirer_indicator", "v_str"), ("card_number", "v_str"),
      ("request_message_type", "v_str"), ("response_code", "v_str"),
      ("processing_code", "v_str"), ("acquiring_institution_id_1", "v_int"),
      ("settlement_date_sms", "v_date"), ("pos_condition_code", "v_str"),
      ("merchant's_type", "v_int"), ("card_acceptor_country", "v_str"),
      ("authorization_id_resp._code", "v_str"), ("local_draft_date", "v_date"),
      ("draft_amount", "v_num"), ("draft_currency_code", "v_str"),
  ])}
)"""

NULL_TOKENS = ("'#N/A', 'NULL', 'nan', 'N/A', 'null', 'NaN', '#N/A N/A', '#NA', '-1.#IND', "
               "'-1.#QNAN', '-NaN', '1.#IND', '1.#QNAN', 'n/a', ''")


def _null_token(c: str) -> str:
    return f"CASE WHEN {c} IN ({NULL_TOKENS}) THEN NULL ELSE {c} END"


def _iso_date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({_null_token(c)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d')::DATE END")


RANGES_CTE = f"""
ranges AS (
  SELECT table_key, low_key_for_range,
    {_iso_date("effective_date")} AS effective_date,
    {_iso_date("valid_until")} AS valid_until,
    {_null_token("delete_indicator")} AS delete_indicator,
    {_null_token("ardef_country")} AS ardef_country,
    {_null_token("country")} AS country,
    {_null_token("region")} AS region,
    {_null_token("account_funding_source")} AS account_funding_source,
    {_null_token("product_id")} AS product_id,
    {_null_token("nnss_indicator")} AS nnss_indicator
  FROM account_range
),
dates AS (
  SELECT DISTINCT file_processing_date FROM file_control WHERE file_processing_date IS NOT NULL
),
active AS (
  SELECT d.file_processing_date, r.* FROM dates d JOIN ranges r
    ON r.delete_indicator = ' ' AND r.effective_date IS NOT NULL
   AND r.effective_date <= d.file_processing_date
   AND (r.valid_until IS NULL OR r.valid_until >= d.file_processing_date)
),
by_high AS (
  SELECT * FROM active QUALIFY row_number() OVER (PARTITION BY file_processing_date, table_key
    ORDER BY effective_date DESC, low_key_for_range ASC) = 1
),
by_low AS (
  SELECT * FROM by_high QUALIFY row_number() OVER (PARTITION BY file_processing_date,
    low_key_for_range ORDER BY table_key) = 1
),
resolved AS (
  SELECT * FROM by_low QUALIFY low_key_for_range > coalesce(lag(table_key) OVER (
    PARTITION BY file_processing_date ORDER BY table_key), -1)
)"""

# ---------------------------------------------------------------- landed files

DECODE_LANDING_LINES_SQL = f"WITH {LINES_CTE}\nSELECT file_id, line_no, client_id, line FROM lines"

FINGERPRINT_LANDING_FILES_SQL = """
WITH distinct_lines AS (
  SELECT file_id, line_no, any_value(line) AS line FROM landing_line GROUP BY file_id, line_no
)
SELECT file_id,
  upper(md5(unhex(string_agg(hex(line) || '0A', '' ORDER BY line_no)))) AS content_md5,
  count(*) AS line_count,
  sum(octet_length(line) + 1) AS byte_count,
  upper(md5(unhex(string_agg(hex(line) || '0A', '' ORDER BY line_no)))) = file_id AS matches_id
FROM distinct_lines GROUP BY file_id
"""

ASSEMBLE_DRAFT_RECORDS_SQL = f"WITH {RECORDS_CTE}\nSELECT * FROM draft_records"

ASSEMBLE_SMS_RECORDS_SQL = f"WITH {RECORDS_CTE}\nSELECT * FROM sms_records"

ASSEMBLE_SETTLEMENT_RECORDS_SQL = f"""WITH {RECORDS_CTE}
SELECT client_id, file_id, record, vss_type, seg_0, seg_1 FROM vss_records"""

LINE_FAMILY_CENSUS_SQL = f"""WITH {LINES_CTE},
classed AS (
  SELECT file_id, client_id,
    CASE
      WHEN substr(line, 1, 2) IN ('05', '06', '07', '25', '26', '27')
        AND substr(line, 4, 1) IN ('0', '1', '2', '3', '4', '5', '6', '7') THEN 'draft'
      WHEN substr(line, 1, 2) = '33' AND substr(line, 4, 1) = '0'
        AND substr(line, 17, 10) = 'SMSRAWDATA' AND substr(line, 35, 3) = 'V22' THEN 'sms'
      WHEN substr(line, 1, 2) = '46' AND substr(line, 4, 1) IN ('0', '1') THEN 'vss'
      WHEN trim(line, {WS}) = '' THEN 'blank'
      ELSE 'other' END AS line_class
  FROM lines
)
SELECT file_id, min(client_id) AS client_id, line_class, count(*) AS lines
FROM classed GROUP BY file_id, line_class
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH per_line AS (
  SELECT file_id, line_no, min(client_id) AS client_id, count(*) AS n
  FROM landing_line GROUP BY file_id, line_no
),
landed AS (
  SELECT file_id, min(client_id) AS client_id, max(n) AS copies FROM per_line GROUP BY file_id
),
regs AS (
  SELECT file_id, min(client_id) AS client_id, count(*) AS registrations
  FROM file_control GROUP BY file_id
)
SELECT coalesce(l.file_id, r.file_id) AS file_id, coalesce(l.client_id, r.client_id) AS client_id,
  coalesce(l.copies, 0) AS copies, coalesce(r.registrations, 0) AS registrations
FROM landed l FULL OUTER JOIN regs r ON l.file_id = r.file_id
WHERE coalesce(l.copies, 0) > 1 OR coalesce(r.registrations, 0) > 1
"""

LATE_LANDING_REPORT_SQL = """
WITH regs AS (
  SELECT file_id, arg_min(client_id, file_processing_date) AS client_id,
    min(file_processing_date) AS file_processing_date
  FROM file_control GROUP BY file_id
),
landed AS (SELECT file_id, min(landed_at) AS first_landed_at FROM landing_line GROUP BY file_id),
lagged AS (
  SELECT r.file_id, r.client_id, r.file_processing_date, l.first_landed_at,
    CAST(floor(epoch(l.first_landed_at - CAST(r.file_processing_date AS TIMESTAMP)) / 86400)
      AS INTEGER) AS lag_days
  FROM regs r JOIN landed l USING (file_id)
)
SELECT * FROM lagged WHERE lag_days > 2
"""

REGISTER_LANDED_FILES_SQL = """
SELECT file_id, min(client_id) AS client_id, 'VI' AS brand_id, 'REGISTERED' AS control_status,
  min(landed_at) AS landed_at
FROM landing_line WHERE file_id NOT IN (SELECT file_id FROM file_control)
GROUP BY file_id
"""

UPDATE_FILE_STATUS_SQL = """
WITH kept AS (
  SELECT file_id, arg_min(client_id, process_start_ts) AS client_id,
    arg_min(file_processing_date, process_start_ts) AS file_processing_date
  FROM file_control GROUP BY file_id
),
per_line AS (
  SELECT file_id, line_no, max(octet_length(line)) AS nbytes FROM landing_line
  GROUP BY file_id, line_no
),
stats AS (
  SELECT file_id, count(*) AS lines,
    arg_min(nbytes, line_no) FILTER (WHERE nbytes > 0) AS width
  FROM per_line GROUP BY file_id
)
SELECT k.file_id, k.client_id, k.file_processing_date,
  CASE WHEN s.lines IS NULL THEN 'MISSING'
       WHEN s.width IS NULL OR s.width NOT IN (168, 170) THEN 'FAILED'
       ELSE 'PROCESSED' END AS control_status,
  coalesce(s.lines, 0) AS total_records
FROM kept k LEFT JOIN stats s USING (file_id)
"""

STREAM_LANDING_INGEST_SQL = f"""WITH {RECORDS_CTE},
base AS (
  SELECT file_id, min(client_id) AS client_id, min(landed_at) AS first_landed_at,
    count(DISTINCT line_no) AS lines
  FROM landing_line GROUP BY file_id
),
d AS (SELECT file_id, count(DISTINCT record) AS n FROM draft_numbered GROUP BY file_id),
s AS (SELECT file_id, count(DISTINCT record) AS n FROM sms_numbered GROUP BY file_id),
v AS (SELECT file_id, count(DISTINCT record) AS n FROM vss_numbered GROUP BY file_id)
SELECT base.file_id, base.client_id, base.first_landed_at, base.lines,
  coalesce(d.n, 0) AS draft_records, coalesce(s.n, 0) AS sms_records,
  coalesce(v.n, 0) AS settlement_records
FROM base LEFT JOIN d USING (file_id) LEFT JOIN s USING (file_id) LEFT JOIN v USING (file_id)
"""

# ---------------------------------------------------------------- fields

EXTRACT_DRAFT_FIELDS_SQL = f"""WITH {FIELDS_CTE}
SELECT client_id, file_id, record,
  {_pick("draft", "draft_code", "raw")},
  {_pick("draft", "account_number", "raw")},
  {_pick("draft", "source_amount", "raw")},
  {_pick("draft", "business_format_code_cr", "raw")}
FROM fields WHERE family = 'draft' GROUP BY client_id, file_id, record
"""

EXTRACT_SETTLEMENT_FIELDS_SQL = f"""WITH {FIELDS_CTE}
SELECT r.client_id, r.file_id, r.record, r.vss_type,
  max(CASE WHEN f.column_name = 'reporting_for_sre_identifier_110' THEN f.raw END)
    AS reporting_for_sre_identifier_110,
  max(CASE WHEN f.column_name = 'rollup_to_sre_identifier_110' THEN f.raw END)
    AS rollup_to_sre_identifier_110
FROM vss_records r LEFT JOIN fields f
  ON f.family = 'vss' AND f.file_id = r.file_id AND f.record = r.record
GROUP BY r.client_id, r.file_id, r.record, r.vss_type
"""

CLEAN_DRAFT_FIELDS_SQL = f"""WITH {FIELDS_CTE}
SELECT client_id, file_id, record,
  {_pick("draft", "draft_code")},
  {_pick("draft", "purchase_date", "v_date")},
  {_pick("draft", "central_processing_date", "v_date")},
  {_pick("draft", "source_amount", "v_num")},
  {_pick("draft", "merchant_category_code", "v_int")}
FROM fields WHERE family = 'draft' GROUP BY client_id, file_id, record
"""

CLEAN_SMS_FIELDS_SQL = f"""WITH {FIELDS_CTE}
SELECT client_id, file_id, record,
  {_pick("sms", "card_number")},
  {_pick("sms", "settlement_date_sms", "v_date")},
  {_pick("sms", "local_draft_date", "v_date")},
  {_pick("sms", "draft_amount", "v_num")},
  {_pick("sms", "acquiring_institution_id_1", "v_int")}
FROM fields WHERE family = 'sms' GROUP BY client_id, file_id, record
"""

REJECT_BAD_FIELD_VALUES_SQL = f"""WITH {FIELDS_CTE}
SELECT family, client_id, file_id, record, column_name, raw AS raw_value FROM fields
WHERE family IN ('draft', 'sms') AND column_type IN ('int', 'float', 'date')
  AND trim(raw, {WS}) <> ''
  AND CASE column_type WHEN 'int' THEN v_int IS NULL WHEN 'float' THEN v_num IS NULL
        ELSE v_date IS NULL END
"""

# ---------------------------------------------------------------- calculated fields

BUSINESS_MODE_SQL = f"""WITH {DRAFT_WIDE_CTE}
SELECT 'draft' AS family, client_id, file_id, record,
  CASE
    WHEN draft_code IN ('05', '06', '07', '25', '26', '27') AND file_type = 'OUT' THEN 'Acquiring'
    WHEN draft_code IN ('05', '06', '07', '25', '26', '27') AND file_type = 'IN' THEN 'Issuing'
    WHEN draft_code IN ('15', '16', '17', '35', '36', '37') AND file_type = 'OUT' THEN 'Issuing'
    WHEN draft_code IN ('15', '16', '17', '35', '36', '37') AND file_type = 'IN' THEN 'Acquiring'
    ELSE '' END AS business_mode
FROM drafts
UNION ALL
SELECT 'sms', client_id, file_id, record,
  CASE issuer_acquirer_indicator WHEN 'A' THEN 'Acquiring' WHEN 'I' THEN 'Issuing' ELSE '' END
FROM messages
"""

_AUTH_VALID = """CASE WHEN {c} LIKE '%x' OR right({c}, 5) IN (' ', '0000', '00000', '0000n', '0000p',
    '0000y') THEN 'INVALID' ELSE 'VALID' END"""

AUTHORIZATION_CODE_CHECK_SQL = f"""WITH {DRAFT_WIDE_CTE}
SELECT 'draft' AS family, client_id, file_id, record, authorization_code,
  {_AUTH_VALID.format(c="authorization_code")} AS authorization_code_valid
FROM drafts
UNION ALL
SELECT 'sms', client_id, file_id, record, "authorization_id_resp._code",
  {_AUTH_VALID.format(c='"authorization_id_resp._code"')}
FROM messages
"""

TRANSACTION_TIMELINESS_SQL = f"""WITH {DRAFT_WIDE_CTE}
SELECT 'draft' AS family, client_id, file_id, record,
  CAST(central_processing_date - purchase_date AS INTEGER) AS timeliness
FROM drafts
UNION ALL
SELECT 'sms', client_id, file_id, record, CAST(settlement_date_sms - local_draft_date AS INTEGER)
FROM messages
"""

SOURCE_CURRENCY_LOOKUP_SQL = f"""WITH {DRAFT_WIDE_CTE},
tx AS (
  SELECT 'draft' AS family, client_id, file_id, record, source_currency_code AS code FROM drafts
  UNION ALL
  SELECT 'sms', client_id, file_id, record, draft_currency_code FROM messages
)
SELECT family, client_id, file_id, record, code AS currency_numeric,
  c.currency_alphabetic_code AS currency_alphabetic
FROM tx LEFT JOIN currency c ON c.currency_numeric_code = tx.code
"""

_FIRST_NON_BLANK = "coalesce({})"


def _first_non_blank(cols: list[str]) -> str:
    return "coalesce(" + ", ".join(
        f"CASE WHEN trim({c}, {WS}) <> '' THEN trim({c}, {WS}) END" for c in cols) + ")"


DRAFT_BUSINESS_FIELDS_SQL = f"""WITH {DRAFT_WIDE_CTE}
SELECT client_id, file_id, record,
  {_first_non_blank(["business_application_id_fl", "business_application_id_cr",
                     "business_application_id_ft"])} AS business_application_id,
  {_first_non_blank(["business_format_code_cr", "business_format_code_fl",
                     "business_format_code_ft", "business_format_code_df",
                     "business_format_code_pd", "business_format_code_sd",
                     "business_format_code_sp"])} AS business_format_code,
  {_first_non_blank(["message_reason_code_df", "message_reason_code_sd",
                     "message_reason_code_sp"])} AS message_reason_code,
  {_first_non_blank(["network_identification_code_df", "network_identification_code_sd",
                     "network_identification_code_sp"])} AS network_identification_code,
  {_first_non_blank(["type_of_purchase_fl", "type_of_purchase_ft"])} AS type_of_purchase,
  greatest(surcharge_amount_df, surcharge_amount_sd, surcharge_amount_sp) AS surcharge_amount
FROM drafts
"""

DRAFT_TRANSACTION_TYPE_SQL = f"""WITH {DRAFT_WIDE_CTE},
typed AS (
  SELECT client_id, file_id, record,
    CASE
      WHEN draft_code IN ('05', '15', '25', '35') AND merchant_category_code IN (4829, 6051, 7995)
        THEN 3
      WHEN draft_code IN ('05', '15', '25', '35') THEN 1
      WHEN draft_code IN ('06', '16', '26', '36') AND usage_code = 1 THEN 19
      WHEN draft_code IN ('07', '17', '27', '37') AND merchant_category_code = 6010 THEN 21
      WHEN draft_code IN ('07', '17', '27', '37') AND merchant_category_code = 6011 THEN 22
      ELSE 255 END AS business_transaction_type,
    CASE WHEN draft_code IN ('25', '26', '27', '35', '36', '37') THEN 1 ELSE 0 END
      AS reversal_indicator
  FROM drafts
)
SELECT t.client_id, t.file_id, t.record, t.business_transaction_type,
  tt.transaction_type_id AS transaction_class, t.reversal_indicator
FROM typed t LEFT JOIN transaction_type tt
  ON tt.business_transaction_type_id = CAST(t.business_transaction_type AS VARCHAR)
"""

SMS_TRANSACTION_TYPE_SQL = f"""WITH {DRAFT_WIDE_CTE},
parts AS (
  SELECT client_id, file_id, record, request_message_type AS mt, response_code AS rc,
    substr(processing_code, 1, 2) AS p, "merchant's_type" AS m, pos_condition_code AS c
  FROM messages
),
typed AS (
  SELECT client_id, file_id, record, mt, rc,
    CASE
      WHEN mt IS NULL OR mt NOT IN ('0200', '0220', '0400', '0420') THEN NULL
      WHEN rc IS DISTINCT FROM '00' THEN CASE WHEN m = 6011 THEN 249 ELSE 236 END
      WHEN coalesce(c NOT IN ('13', '51'), true) AND coalesce(m NOT IN (4815, 6010, 6011), true)
        THEN CASE p WHEN '00' THEN 1 WHEN '10' THEN 30 WHEN '11' THEN 3 WHEN '19' THEN 115
          WHEN '20' THEN 19 WHEN '26' THEN 25 WHEN '29' THEN 200 WHEN '50' THEN 27 END
      WHEN c = '13' AND coalesce(m NOT IN (4815, 6010, 6011), true)
        THEN CASE p WHEN '22' THEN 20 END
      WHEN coalesce(c NOT IN ('13', '51'), true) AND m = 6010 THEN CASE p WHEN '01' THEN 21 END
      WHEN coalesce(c NOT IN ('13', '51'), true) AND m = 6011
        THEN CASE p WHEN '01' THEN 22 WHEN '30' THEN 247 WHEN '40' THEN 250 END
      END AS business_transaction_type,
    CASE WHEN mt IN ('0400', '0420') AND rc = '00' THEN 1 ELSE 0 END AS reversal_indicator
  FROM parts
)
SELECT t.client_id, t.file_id, t.record, t.business_transaction_type, t.reversal_indicator,
  CASE tt.transaction_type_id
    WHEN 'PUR' THEN CASE WHEN t.reversal_indicator = 1 THEN '25' ELSE '05' END
    WHEN 'CRD' THEN CASE WHEN t.reversal_indicator = 1 THEN '26' ELSE '06' END
    WHEN 'CSH' THEN CASE WHEN t.reversal_indicator = 1 THEN '27' ELSE '07' END
    ELSE '' END AS transaction_code_sms
FROM typed t LEFT JOIN transaction_type tt
  ON tt.business_transaction_type_id = CAST(t.business_transaction_type AS VARCHAR)
"""

NET_CLEARING_POSITION_SQL = f"""WITH {DRAFT_WIDE_CTE},
modes AS ({BUSINESS_MODE_SQL}),
codes AS ({SMS_TRANSACTION_TYPE_SQL}),
tx AS (
  SELECT 'draft' AS family, client_id, file_id, record, fd, draft_code AS code,
    source_amount AS amount, source_currency_code AS currency_numeric
  FROM drafts
  UNION ALL
  SELECT 'sms', client_id, file_id, record, fd, transaction_code_sms, draft_amount,
    draft_currency_code
  FROM messages JOIN codes USING (client_id, file_id, record)
),
sided AS (
  SELECT client_id, fd, currency_numeric, amount,
    CASE WHEN code IN ('05', '07', '26') THEN 1 ELSE -1 END
      * CASE WHEN business_mode = 'Acquiring' THEN 1 ELSE -1 END AS side
  FROM tx JOIN modes USING (family, client_id, file_id, record)
  WHERE code IN ('05', '06', '07', '25', '26', '27') AND business_mode <> ''
    AND amount IS NOT NULL AND fd IS NOT NULL
)
SELECT client_id, fd AS file_processing_date, currency_numeric, count(*) AS records,
  coalesce(sum(amount) FILTER (WHERE side = 1), 0) AS owed_to_client,
  coalesce(sum(amount) FILTER (WHERE side = -1), 0) AS owed_by_client,
  sum(amount * side) AS net_amount
FROM sided GROUP BY client_id, fd, currency_numeric
"""

# ---------------------------------------------------------------- stored files

STORED_FILE_RECONCILIATION_SQL = f"""WITH {RECORDS_CTE},
expected AS (
  SELECT file_id, 'draft' AS type_record, record FROM draft_records
  UNION ALL SELECT file_id, 'sms', record FROM sms_records
  UNION ALL SELECT file_id, 'vss_' || vss_type, record FROM vss_records
),
stored AS (
  SELECT file_id, type_record, record, count(*) AS n FROM stored_record
  GROUP BY file_id, type_record, record
),
counts AS (
  SELECT file_id, type_record, count(e.record) AS expected_records,
    count(s.record) AS stored_records,
    count(*) FILTER (WHERE s.record IS NULL) AS missing_records,
    count(*) FILTER (WHERE e.record IS NULL) AS extra_records,
    coalesce(sum(s.n), 0) - count(s.record) AS repeated_rows
  FROM expected e FULL JOIN stored s USING (file_id, type_record, record)
  GROUP BY file_id, type_record
),
landed AS (SELECT file_id, min(client_id) AS client_id FROM landing_line GROUP BY file_id),
held AS (SELECT file_id, min(client_id) AS client_id FROM stored_record GROUP BY file_id)
SELECT c.*, coalesce(l.client_id, h.client_id) AS client_id,
  missing_records = 0 AND extra_records = 0 AND repeated_rows = 0 AS complete
FROM counts c LEFT JOIN landed l USING (file_id) LEFT JOIN held h USING (file_id)
"""

# Without the storing time of restored records, which is the time of the repair.
RECORDS_AFTER_REPAIR = f"""WITH {RECORDS_CTE},
expected AS (
  SELECT file_id, 'draft' AS type_record, record FROM draft_records
  UNION ALL SELECT file_id, 'sms', record FROM sms_records
  UNION ALL SELECT file_id, 'vss_' || vss_type, record FROM vss_records
),
held AS (
  SELECT * FROM stored_record QUALIFY row_number() OVER (
    PARTITION BY file_id, type_record, record ORDER BY stored_at DESC, client_id) = 1
),
landed AS (SELECT file_id, min(client_id) AS client_id FROM landing_line GROUP BY file_id)
SELECT file_id, type_record, record, coalesce(h.client_id, l.client_id) AS client_id,
  h.stored_at AS kept_stored_at, h.record IS NULL AS restored
FROM expected e LEFT JOIN held h USING (file_id, type_record, record) JOIN landed l USING (file_id)
UNION ALL
SELECT file_id, type_record, record, client_id, stored_at, false
FROM stored_record WHERE file_id NOT IN (SELECT file_id FROM expected)
"""

# ---------------------------------------------------------------- account ranges

RESOLVE_ACCOUNT_RANGES_SQL = f"""WITH {RANGES_CTE}
SELECT file_processing_date, low_key_for_range, table_key, effective_date, ardef_country,
  country, region, account_funding_source, product_id
FROM resolved
"""

CARD_LOOKUP_CTE = DRAFT_WIDE_CTE + "," + RANGES_CTE + f""",
cards AS (
  SELECT 'draft' AS family, client_id, file_id, record, fd, account_number AS card,
    merchant_country_code AS merchant_country FROM drafts
  UNION ALL
  SELECT 'sms', client_id, file_id, record, fd, card_number, card_acceptor_country FROM messages
),
keyed AS (
  SELECT *, CASE WHEN regexp_full_match(substr(replace(card, '*', '0'), 1, 9), '[0-9]+')
    THEN CAST(substr(replace(card, '*', '0'), 1, 9) AS BIGINT) END AS card_key
  FROM cards
),
looked_up AS (
  SELECT k.*, r.low_key_for_range, r.table_key, r.ardef_country, r.country, r.region,
    r.account_funding_source, r.product_id
  FROM keyed k LEFT JOIN resolved r
    ON r.file_processing_date = k.fd AND k.card_key BETWEEN r.low_key_for_range AND r.table_key
)"""

CARD_RANGE_LOOKUP_SQL = f"""WITH {CARD_LOOKUP_CTE}
SELECT family, client_id, file_id, record, card_key, low_key_for_range, table_key, ardef_country,
  country, region, account_funding_source, product_id
FROM looked_up
"""

CARD_RANGE_COVERAGE_SQL = f"""WITH {CARD_LOOKUP_CTE}
SELECT client_id, fd AS file_processing_date, count(*) AS records,
  count(*) FILTER (WHERE table_key IS NULL) AS unmatched,
  (count(*) FILTER (WHERE table_key IS NULL)) / count(*) AS unmatched_share
FROM looked_up GROUP BY client_id, fd
"""

DOMESTIC_SHARE_BY_CLIENT_SQL = f"""WITH {CARD_LOOKUP_CTE}
SELECT client_id, family, count(*) AS records,
  count(*) FILTER (WHERE table_key IS NOT NULL) AS matched,
  count(*) FILTER (WHERE table_key IS NOT NULL AND country = merchant_country) AS domestic
FROM looked_up GROUP BY client_id, family
"""

# ---------------------------------------------------------------- settlement

SETTLEMENT_ROWS_CTE = FIELDS_CTE + """,
reports AS (
  SELECT client_id, file_id, record, vss_type, min(fd) AS fd,
    max(CASE WHEN column_name LIKE 'reporting_for_sre_identifier%' THEN v_str END) AS reporting_id,
    max(CASE WHEN column_name LIKE 'rollup_to_sre_identifier%' THEN v_str END) AS rollup_id,
    max(CASE WHEN column_name LIKE 'report_date%' THEN v_date END) AS report_date,
    max(CASE WHEN column_name LIKE 'amount%' THEN v_num END) AS amount
  FROM fields WHERE family = 'vss' GROUP BY client_id, file_id, record, vss_type
),
labelled AS (
  SELECT r.*, CAST(r.vss_type AS BIGINT) AS vss_report_type,
    CASE WHEN r.reporting_id = r.rollup_id THEN 10
         WHEN EXISTS (SELECT 1 FROM reports o WHERE o.file_id = r.file_id
                      AND o.vss_type = r.vss_type AND o.rollup_id = r.reporting_id
                      AND o.reporting_id <> r.reporting_id) THEN 1
         ELSE 0 END AS aggregation_level
  FROM reports r
)"""

LABEL_SETTLEMENT_REPORTS_SQL = f"""WITH {SETTLEMENT_ROWS_CTE}
SELECT client_id, file_id, record, vss_report_type, reporting_id, rollup_id, report_date, amount,
  aggregation_level
FROM labelled
"""

SETTLEMENT_LEVEL_TOTALS_SQL = f"""WITH {SETTLEMENT_ROWS_CTE}
SELECT client_id, fd AS file_processing_date, vss_report_type, aggregation_level,
  count(*) AS rows, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount
FROM labelled WHERE fd IS NOT NULL
GROUP BY client_id, fd, vss_report_type, aggregation_level
"""

SETTLEMENT_ROLLUP_CLOSURE_SQL = f"""WITH RECURSIVE {RECORDS_CTE},
layout AS (SELECT DISTINCT type_record, tcsn, column_name, position, length FROM field_layout),
pairs AS (
  SELECT DISTINCT r.file_id, CAST(r.vss_type AS BIGINT) AS t,
    coalesce(nullif(trim(substr(r.seg_0, fr.position, fr.length), {WS}), ''), ' ') AS rid,
    coalesce(nullif(trim(substr(r.seg_0, fp.position, fp.length), {WS}), ''), ' ') AS pid
  FROM vss_records r
  JOIN layout fr ON fr.type_record = 'vss_' || r.vss_type
    AND fr.column_name LIKE 'reporting_for_sre_identifier%'
  JOIN layout fp ON fp.type_record = 'vss_' || r.vss_type
    AND fp.column_name LIKE 'rollup_to_sre_identifier%'
),
parent AS (SELECT file_id, t, rid AS node, min(pid) AS par FROM pairs GROUP BY file_id, t, rid),
walk(file_id, t, start, cur, depth, seen, done, cyclic) AS (
  SELECT DISTINCT file_id, t, rid, rid, 0, [rid], false, false FROM pairs
  UNION ALL
  SELECT w.file_id, w.t, w.start,
    CASE WHEN p.par IS NULL OR p.par = w.cur THEN w.cur ELSE p.par END,
    CASE WHEN p.par IS NULL OR p.par = w.cur THEN w.depth ELSE w.depth + 1 END,
    list_append(w.seen, p.par),
    p.par IS NULL OR p.par = w.cur OR list_contains(w.seen, p.par),
    p.par IS NOT NULL AND p.par <> w.cur AND list_contains(w.seen, p.par)
  FROM walk w LEFT JOIN parent p ON p.file_id = w.file_id AND p.t = w.t AND p.node = w.cur
  WHERE NOT w.done
)
SELECT file_id, t AS vss_report_type, start AS reporting_id, cur AS root_id,
  CAST(depth AS INTEGER) AS depth, cyclic
FROM walk WHERE done
"""

# ---------------------------------------------------------------- fee rules

ACTIVE_FEE_RULES_SQL = """
WITH rules AS (SELECT DISTINCT * FROM fee_rule),
dates AS (
  SELECT DISTINCT file_processing_date FROM file_control WHERE file_processing_date IS NOT NULL
),
active AS (
  SELECT d.file_processing_date, r.region_country_code, r.rule_id, r.valid_from
  FROM dates d JOIN rules r ON r.valid_from IS NOT NULL
    AND r.valid_from <= d.file_processing_date
    AND (r.valid_until IS NULL OR r.valid_until >= d.file_processing_date)
)
SELECT file_processing_date, region_country_code, rule_id, valid_from,
  CAST(dense_rank() OVER (PARTITION BY file_processing_date, region_country_code
    ORDER BY rule_id) AS INTEGER) AS rule_rank
FROM active
"""

# Criteria matching evaluates, in sheet order.
EVALUATED_CRITERIA = (
    "business_mode", "issuer_country", "issuer_region", "technology_indicator", "product_id",
    "fast_funds", "travel_indicator", "b2b_program_id", "account_funding_source",
    "nnss_indicator", "product_subtype", "transaction_code", "transaction_code_qualifier",
    "issuer_bin_8", "acquirer_bin", "acquirer_business_id", "transaction_amount_currency",
    "transaction_amount", "acquirer_country", "acquirer_region", "merchant_country_code",
    "merchant_country_region", "merchant_category_code", "requested_payment_service",
    "usage_code", "authorization_characteristics_indicator", "authorization_code",
    "pos_terminal_capability", "cardholder_id_method", "pos_entry_mode", "timeliness",
    "reimbursement_attribute", "special_condition_indicator", "fee_program_indicator",
    "moto_eci_indicator", "acceptance_terminal_indicator", "prepaid_card_indicator",
    "pos_environment_code", "business_format_code", "business_application_id", "type_purchase",
    "network_identification_code", "message_reason_code", "surcharge_amount",
    "authorized_amount", "authorization_response_code", "merchant_verification_value",
    "dynamic_currency_conversion_indicator", "cvv2_result_code", "national_tax_indicator",
    "merchant_vat", "summary_commodity", "processing_code_transaction_type",
    "point_of_service_condition_code",
)

_CELLS = "\n  UNION ALL\n  ".join(
    f"SELECT region_country_code, rule_id, valid_from, '{c}' AS criterion, "
    f"upper(replace(CAST({c} AS VARCHAR), ' ', '')) AS cell FROM rules"
    for c in EVALUATED_CRITERIA)

CRITERIA_CTE = f"""
rules AS (SELECT DISTINCT * FROM fee_rule),
cells AS (
  {_CELLS}
),
criteria AS (
  SELECT region_country_code, rule_id, valid_from, criterion, cell,
    CASE WHEN criterion IN ('timeliness', 'surcharge_amount') THEN 'numeric'
         WHEN criterion = 'transaction_amount' THEN 'amount' ELSE 'list' END AS kind
  FROM cells WHERE cell IS NOT NULL AND cell NOT IN ('', 'NAN', 'NONE')
)"""

NORMALIZE_RULE_CRITERIA_SQL = f"WITH {CRITERIA_CTE}\nSELECT * FROM criteria"

_CELL_LIST = ",\n      ".join(
    f"CASE WHEN upper(replace({c}, ' ', '')) NOT IN ('', 'NAN', 'NONE') "
    f"THEN '{c}=' || upper(replace({c}, ' ', '')) END" for c in EVALUATED_CRITERIA)

SHADOWED_FEE_RULES_SQL = f"""WITH versions AS (
  SELECT DISTINCT region_country_code, rule_id, valid_from, valid_until,
    list_filter([
      {_CELL_LIST}], lambda x: x IS NOT NULL) AS cells
  FROM fee_rule
),
dates AS (
  SELECT DISTINCT file_processing_date FROM file_control WHERE file_processing_date IS NOT NULL
),
active AS (
  SELECT * FROM dates JOIN versions ON valid_from <= file_processing_date
    AND (valid_until IS NULL OR valid_until >= file_processing_date)
)
SELECT b.file_processing_date, b.region_country_code, b.rule_id, b.valid_from,
  min(a.rule_id) AS shadowed_by
FROM active b JOIN active a ON a.file_processing_date = b.file_processing_date
  AND a.region_country_code = b.region_country_code AND a.rule_id < b.rule_id
  AND list_has_all(b.cells, a.cells)
GROUP BY b.file_processing_date, b.region_country_code, b.rule_id, b.valid_from
"""

_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
_NUMERIC_FORM = (rf"((<=|>=|==|!=|<|>|=){_NUM}|([0-9]+\.?[0-9]*|\.[0-9]+)"
                 rf"|BETWEEN{_NUM}AND{_NUM})")

REPORT_MALFORMED_RULE_CELLS_SQL = f"""WITH {CRITERIA_CTE}
SELECT region_country_code, rule_id, valid_from, criterion, cell FROM criteria
WHERE CASE kind
  WHEN 'numeric' THEN NOT regexp_full_match(cell, '{_NUMERIC_FORM}')
  WHEN 'amount' THEN NOT regexp_full_match(cell, '[A-Z]{{3}},{_NUMERIC_FORM}')
  ELSE len(list_filter(string_split(replace(cell, 'SPACE', ' '), ','),
    lambda t: replace(t, 'NOT:', '') = '')) > 0 END
"""

RATES_CTE = """
rates AS (
  SELECT upper(trim(brand)) AS brand, rate_date, upper(trim(currency_from)) AS currency_from,
    upper(trim(currency_to)) AS currency_to, exchange_value
  FROM fx_rate
)"""

MISSING_RATE_REPORT_SQL = f"""WITH {RATES_CTE},
dates AS (
  SELECT DISTINCT file_processing_date FROM file_control WHERE file_processing_date IS NOT NULL
),
fee_ccy AS (
  SELECT DISTINCT d.file_processing_date, r.fee_currency
  FROM dates d JOIN fee_rule r ON r.valid_from IS NOT NULL
    AND r.valid_from <= d.file_processing_date
    AND (r.valid_until IS NULL OR r.valid_until >= d.file_processing_date)
  WHERE r.fee_currency IS NOT NULL
)
SELECT f.file_processing_date, c.currency_alphabetic_code AS currency_from,
  f.fee_currency AS currency_to
FROM fee_ccy f, (SELECT DISTINCT currency_alphabetic_code FROM currency) c
WHERE c.currency_alphabetic_code <> f.fee_currency
  AND NOT EXISTS (SELECT 1 FROM rates x WHERE x.brand = 'VISA'
    AND x.rate_date = f.file_processing_date AND x.currency_from = c.currency_alphabetic_code
    AND x.currency_to = f.fee_currency)
"""

RULE_FEE_GRID_SQL = f"""WITH {RATES_CTE},
rules AS (
  SELECT DISTINCT * FROM fee_rule WHERE valid_from IS NOT NULL AND valid_from <= DATE '2025-11-18'
    AND (valid_until IS NULL OR valid_until >= DATE '2025-11-18')
),
day AS (
  SELECT currency_from, currency_to, max(exchange_value) AS v FROM rates
  WHERE brand = 'VISA' AND rate_date = DATE '2025-11-18' GROUP BY currency_from, currency_to
),
grid AS (
  SELECT r.region_country_code, r.rule_id, r.valid_from, c.currency_alphabetic_code AS s,
    r.fee_currency, r.fee_variable, r.fee_fixed, r.fee_min, r.fee_cap,
    CASE WHEN c.currency_alphabetic_code = r.fee_currency THEN 1 ELSE d.v END AS rate
  FROM rules r CROSS JOIN (SELECT DISTINCT currency_alphabetic_code FROM currency) c
  LEFT JOIN day d ON d.currency_from = c.currency_alphabetic_code AND d.currency_to = r.fee_currency
),
terms AS (
  SELECT *,
    CASE WHEN fee_fixed <> 0 THEN fee_fixed * rate END AS fx,
    CASE WHEN fee_min <> 0 THEN fee_min * rate END AS mn,
    CASE WHEN fee_cap <> 0 THEN fee_cap * rate END AS cp
  FROM grid
),
fee AS (
  SELECT *, 100 * coalesce(fee_variable, 0) + coalesce(fx, 0) AS base FROM terms
),
bounded AS (
  SELECT *, CASE WHEN mn IS NOT NULL AND mn > base THEN mn ELSE base END AS raised FROM fee
)
SELECT region_country_code, rule_id, valid_from, s AS source_currency,
  CAST(rate AS DECIMAL(18, 9)) AS exchange_value,
  CAST(CASE WHEN cp IS NOT NULL AND cp < raised THEN cp ELSE raised END AS DECIMAL(38, 15))
    AS fee_amount
FROM bounded
"""

# ---------------------------------------------------------------- master data

LOAD_ACCOUNT_RANGES_SQL = f"""WITH {RANGES_CTE}
SELECT table_key, low_key_for_range, effective_date, valid_until, delete_indicator,
  ardef_country, product_id, nnss_indicator
FROM ranges
"""

RANGE_VERSION_HISTORY_SQL = f"""WITH {RANGES_CTE}
SELECT table_key, count(*) AS versions,
  count(*) FILTER (WHERE delete_indicator IS DISTINCT FROM ' ') AS deleted,
  count(DISTINCT low_key_for_range) AS distinct_low_keys,
  min(effective_date) AS first_effective, max(effective_date) AS last_effective,
  count(*) FILTER (WHERE valid_until IS NULL) AS open_ended
FROM ranges GROUP BY table_key
"""

_CODE = ("CASE WHEN length(regexp_replace({c}, '\\.0$', '')) < 3 "
         "THEN lpad(regexp_replace({c}, '\\.0$', ''), 3, '0') "
         "ELSE regexp_replace({c}, '\\.0$', '') END")

LOAD_EXCHANGE_RATES_SQL = f"""
SELECT upper(trim(brand, {WS})) AS brand, rate_date, upper(trim(currency_from, {WS})) AS currency_from,
  upper(trim(currency_to, {WS})) AS currency_to, exchange_value,
  {_CODE.format(c="currency_from_code")} AS currency_from_code,
  {_CODE.format(c="currency_to_code")} AS currency_to_code
FROM fx_rate
"""

LOAD_FEE_RULES_SQL = """
SELECT coalesce(region_country_code, '') AS region_country_code, rule_id, valid_from, valid_until,
  coalesce(fee_currency, '') AS fee_currency, fee_variable, fee_fixed,
  coalesce(merchant_category_code, '') AS merchant_category_code
FROM fee_rule
"""

_REQUIRED = ("jurisdiction", "guide_date", "valid_from", "fee_program", "rule_id", "fpi",
             "fee_descriptor", "fee_description", "cod_hierarchy")

VALIDATE_FEE_RULES_SQL = "SELECT * FROM (\n  " + "\n  UNION ALL\n  ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM fee_rule"
    for c in _REQUIRED) + "\n) WHERE null_rows > 0"

LOAD_TRANSACTION_TYPES_SQL = """
SELECT transaction_type_id, count(DISTINCT business_transaction_type_id) AS type_count
FROM transaction_type GROUP BY transaction_type_id
"""

CLIENT_BIN_TABLE_SQL = f"""
WITH tokens AS (
  SELECT client_id, 'issuing_6' AS bin_kind, trim(unnest(string_split(issuing_bins_6_digits, ',')), {WS}) AS bin FROM client
  UNION ALL
  SELECT client_id, 'issuing_8', trim(unnest(string_split(issuing_bins_8_digits, ',')), {WS}) FROM client
  UNION ALL
  SELECT client_id, 'acquiring', trim(unnest(string_split(acquiring_bins, ',')), {WS}) FROM client
)
SELECT DISTINCT client_id, bin_kind,
  CASE WHEN bin_kind = 'acquiring' AND length(bin) < 6 THEN lpad(bin, 6, '0') ELSE bin END AS bin
FROM tokens WHERE bin <> ''
"""

MASTER_KEY_AUDIT_SQL = f"""
SELECT 'client' AS table_name, coalesce(client_id, '') AS key_text, count(*) AS rows
FROM client GROUP BY client_id HAVING count(*) > 1
UNION ALL
SELECT 'country', coalesce(country_code, ''), count(*) FROM country
GROUP BY country_code HAVING count(*) > 1
UNION ALL
SELECT 'currency', coalesce(currency_numeric_code, ''), count(*) FROM currency
GROUP BY currency_numeric_code HAVING count(*) > 1
UNION ALL
SELECT 'transaction_type', coalesce(business_transaction_type_id, ''), count(*)
FROM transaction_type GROUP BY business_transaction_type_id HAVING count(*) > 1
UNION ALL
SELECT 'file_control', coalesce(file_id, ''), count(*) FROM file_control
GROUP BY file_id HAVING count(*) > 1
UNION ALL
SELECT 'fee_rule', coalesce(region_country_code, '') || '|' || coalesce(CAST(rule_id AS VARCHAR), '')
  || '|' || coalesce(CAST(valid_from AS VARCHAR), ''), count(*)
FROM fee_rule GROUP BY region_country_code, rule_id, valid_from HAVING count(*) > 1
UNION ALL
SELECT 'fx_rate', coalesce(b, '') || '|' || coalesce(CAST(rate_date AS VARCHAR), '') || '|'
  || coalesce(f, '') || '|' || coalesce(t, ''), count(*)
FROM (SELECT upper(trim(brand, {WS})) AS b, rate_date, upper(trim(currency_from, {WS})) AS f,
        upper(trim(currency_to, {WS})) AS t FROM fx_rate)
GROUP BY b, rate_date, f, t HAVING count(*) > 1
"""


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL, for every constant of this module."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str) and not name.startswith("_"):
            out[name[: -len("_SQL")].lower()] = value
    return out
