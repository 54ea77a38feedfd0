"""Query plans for parsing and validating uploaded CSV files, each with its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.datasets import ITEMS, SHOP_DATASETS
from tillgate.jobs.error_log import ERROR_LOG
from tillgate.jobs.upload_queue import (
    audit_gate,
    log_rejected_files,
    process_upload_queue,
    score_files,
)
from tillgate.plans.sql_parts import (
    json_number,
    quality_score_sql,
    time_of,
    nullify_tokens,
)
from tillgate.quality.verdicts import format_issues, format_score
from tillgate.sources import uploads
from tillgate.sources.dumps import DumpReader
from tillgate.sources.store import Store

_REQUIRED = " ".join(
    f"WHEN '{name}' THEN {list(dataset.required)}"
    for name, dataset in SHOP_DATASETS.items()
)

_FILES = rf"""
lines AS (
    SELECT file_id, generate_subscripts(found, 1) - 1 AS record_no, unnest(found) AS line
    FROM (
        SELECT file_id,
               regexp_extract_all(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '("[^"]*"|[^\r\n])+') AS found
        FROM upload_files
    )
),
records AS MATERIALIZED (
    SELECT file_id, record_no,
           [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^,])*),', 1)] AS fields
    FROM lines
),
files AS MATERIALIZED (
    SELECT file_id, load_id, dataset, uploaded_at, coalesce(fields, []) AS header,
           CASE dataset {_REQUIRED} ELSE [] END AS required,
           list_filter(required, lambda name: NOT list_contains(coalesce(fields, []), name)) AS missing
    FROM upload_files LEFT JOIN (FROM records WHERE record_no = 0) USING (file_id)
),
headers AS (
    SELECT *, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name FROM files
),
cells AS (
    SELECT *, {nullify_tokens("fields[column_no]")} AS value, len(fields) != len(header) AS ragged,
           list_position(header, column_name) = column_no AS is_first
    FROM headers JOIN records USING (file_id) WHERE record_no > 0
)"""

_SCORES = f"""
cleaned AS (
    SELECT file_id, list(kept ORDER BY column_no) AS row_values,
           bool_and(kept IS NOT NULL OR NOT list_contains(required, column_name)) AS complete
    FROM (
        SELECT *, if(dataset = 'orders' AND regexp_matches(column_name, 'timestamp|date'),
                     {time_of("value")}::VARCHAR, value) AS kept
        FROM cells WHERE is_first
    )
    GROUP BY file_id, record_no
),
figures AS (
    SELECT file_id, count(DISTINCT row_values) AS rows_kept, count(row_values) - rows_kept AS dupes_removed,
           count(DISTINCT row_values) FILTER (complete) AS complete_rows,
           coalesce({quality_score_sql("complete_rows", "rows_kept")}, 0) AS score
    FROM files LEFT JOIN cleaned USING (file_id) WHERE missing = [] GROUP BY 1
),
scores AS (
    SELECT *, CASE WHEN score IS NULL THEN 'SCHEMA ERROR' WHEN score >= 7 THEN 'PASSED' ELSE 'FAILED' END AS status,
           CASE WHEN score IS NULL THEN array_to_string(['missing column ' || name FOR name IN missing], ', ')
                WHEN complete_rows < rows_kept THEN 'missing_value' ELSE 'None' END AS issues
    FROM files LEFT JOIN figures USING (file_id)
)"""


def _read_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return DumpReader(spark, data_dir).spread("upload_files")


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded files into one row per field, with its column name and string value."""
    return uploads.parse_cells(_read_upload_files(spark, data_dir))


SCAN_CSV_SQL = f"WITH {_FILES} SELECT file_id, record_no, column_no, column_name, value, ragged FROM cells"


def scan_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploaded order items into one typed schema, counting unparseable values per record."""
    return uploads.parse_typed_records(_read_upload_files(spark, data_dir), ITEMS)


def _money_sql(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '-?[0-9]{{1,15}}(\.[0-9]+)?') THEN {text}::DECIMAL(18, 2) END"


SCAN_CSV_TYPED_SQL = f"""
WITH {_FILES},
texts AS (
    SELECT file_id, record_no,
           {", ".join(f"max(value) FILTER (column_name = '{name}') AS {name}" for name in ITEMS.columns)},
           count(value) FILTER (column_name IN ('order_item_id', 'shipping_limit_date', 'price', 'freight_value'))
               AS given
    FROM cells WHERE dataset = 'items' AND is_first GROUP BY 1, 2
),
typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(order_item_id, '-?[0-9]{{1,18}}') THEN order_item_id::BIGINT END
            AS order_item_id,
        {time_of("shipping_limit_date")} AS shipping_limit_date,
        {_money_sql("price")} AS price, {_money_sql("freight_value")} AS freight_value)
    FROM texts
)
SELECT * EXCLUDE (given),
       given::INT - (order_item_id IS NOT NULL)::INT - (shipping_limit_date IS NOT NULL)::INT
           - (price IS NOT NULL)::INT - (freight_value IS NOT NULL)::INT AS bad_fields
FROM typed
"""


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file from all of its values."""
    return uploads.infer_types(_read_upload_files(spark, data_dir))


INFER_CSV_TYPES_SQL = rf"""
WITH {_FILES}
SELECT file_id, column_no, column_name,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'float'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean' ELSE 'text' END AS inferred_type,
       count(value) AS value_count, count(record_no) - count(value) AS null_count
FROM headers LEFT JOIN cells USING (file_id, column_no, column_name) GROUP BY 1, 2, 3
"""


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required columns missing from each uploaded file."""
    return uploads.check_headers(DumpReader(spark, data_dir).raw("upload_files"))


CHECK_REQUIRED_COLUMNS_SQL = f"""
WITH {_FILES}
SELECT file_id, dataset, coalesce(array_to_string(missing, ','), '') AS missing_columns,
       if(missing = [], 'OK', 'SCHEMA ERROR') AS status
FROM files
"""


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows kept, duplicates removed, score, status and issues for each file, by upload and dataset."""
    return score_files(_read_upload_files(spark, data_dir)).withColumns(
        {
            "score": format_score(F.col("score")),
            "issues": format_issues(F.col("issues")),
        }
    )


VALIDATION_REPORT_SQL = f"""
WITH {_FILES}, {_SCORES}
SELECT load_id, dataset, file_id, rows_kept, dupes_removed, score || '/10' AS score, status, issues FROM scores
"""


def sink_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append an error log entry for each uploaded file that fails validation, and return the log."""
    store = Store.scratch(spark)
    log_rejected_files(store, _read_upload_files(spark, data_dir))
    return store.read(ERROR_LOG).drop("id", "attempt_id")


SINK_ERROR_LOG_SQL = f"""
WITH {_FILES}, {_SCORES}
SELECT 'uploads' AS dag_id, dataset AS task_id, uploaded_at AS execution_date,
       printf('File %d of upload %d: %s. Issues: %s.', file_id, load_id,
              concat_ws(' with ', status, score || '/10'), issues) AS error_message
FROM scores WHERE status != 'PASSED'
"""


def job_upload_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all queued uploads, publish the latest one that passes and return the report."""
    return process_upload_queue(
        Store.scratch(spark), _read_upload_files(spark, data_dir)
    ).drop("file_id", "issues")


JOB_UPLOAD_QUEUE_SQL = f"""
WITH {_FILES}, {_SCORES},
taken AS (
    FROM scores WHERE required != []
    QUALIFY row_number() OVER (PARTITION BY load_id, dataset ORDER BY uploaded_at DESC, file_id DESC) = 1
),
judged AS (
    SELECT *, bool_and(status = 'PASSED') OVER (PARTITION BY load_id) AS accepted FROM taken
    QUALIFY count(*) OVER (PARTITION BY load_id) = 4
)
SELECT load_id, dataset, rows_kept, dupes_removed, score, status, accepted,
       load_id IN (SELECT load_id FROM judged WHERE accepted ORDER BY uploaded_at DESC, file_id DESC LIMIT 1)
           AS is_live
FROM judged
"""


def job_gate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the model gate's recorded responses for invalid files it accepted and valid files it rejected."""
    return audit_gate(
        Store.scratch(spark),
        _read_upload_files(spark, data_dir),
        DumpReader(spark, data_dir).spread("scorer_replies"),
    )


JOB_GATE_AUDIT_SQL = f"""
WITH {_FILES}, {_SCORES},
answers AS (
    SELECT load_id, dataset,
           if(contains(reply_text, '```json'), regexp_extract(reply_text, '(?s)```json(.*?)(```|$)', 1), reply_text)
               AS answer,
           CASE WHEN json_valid(answer) THEN answer END AS doc
    FROM scorer_replies WHERE outcome = 'answered'
),
opinions AS (
    SELECT load_id, dataset, min({json_number("doc->'$.quality_score_1_to_10'")}) AS model_score
    FROM answers GROUP BY 1, 2
)
SELECT load_id, dataset, file_id, status = 'PASSED' AS file_passed, model_score,
       CASE WHEN model_score IS NULL THEN 'unjudged' WHEN model_score >= 7 AND NOT file_passed THEN 'missed'
            WHEN model_score < 7 AND file_passed THEN 'false_alarm' ELSE 'agreed' END AS finding
FROM scores LEFT JOIN opinions USING (load_id, dataset)
QUALIFY row_number() OVER (PARTITION BY load_id, dataset ORDER BY uploaded_at DESC, file_id DESC) = 1
"""
