"""DuckDB reference queries for the reports on records and raw input lines."""

PARSE_RECORD_SQL = r"""
    TRY_CAST(regexp_extract(rtrim(line, ' '), '^([+-]?[0-9]+) ', 1) AS BIGINT) AS record_id,
    string_split(line, ' ')[2] AS label
"""

PARSE_POINT_SQL = r"""
    CASE WHEN list_bool_and([regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                             AND coalesce(isfinite(TRY_CAST(field AS DOUBLE)), false)
                             FOR field IN string_split(rtrim(line, ','), ',')])
         THEN TRY_CAST(string_split(rtrim(line, ','), ',') AS DOUBLE[]) END AS vec
"""

CLASS_COUNTS = "SELECT label, count(*) AS n FROM class_records WHERE label IS NOT NULL GROUP BY label"

SORTED_CLASS_COUNTS = (
    f"SELECT *, row_number() OVER (ORDER BY label) AS label_order FROM ({CLASS_COUNTS})"
)

MOST_FREQUENT_CLASS = f"{CLASS_COUNTS} ORDER BY n DESC, label LIMIT 1"

ONE_CLASS_COUNT = f"SELECT * FROM ({CLASS_COUNTS}) WHERE label = 'maxPartitionSize'"

RECORD_COUNT = "SELECT count(*) AS n_rows FROM class_records"

CLASS_COUNT_BY_BUCKET = """
    SELECT *, (sum(partial_n) OVER (PARTITION BY label))::BIGINT AS total_n
    FROM (SELECT ((record_id % 16 + 16) % 16)::INT AS bucket, label, count(*) AS partial_n
          FROM class_records WHERE label IS NOT NULL GROUP BY ALL)
"""

CLASS_FREQUENCY_RANKING = f"""
    SELECT *, row_number() OVER ranking AS freq_rank, sum(n) OVER ranking / sum(n) OVER () AS cumulative_share
    FROM ({CLASS_COUNTS}) WINDOW ranking AS (ORDER BY n DESC, label)
"""

CURRENT_CLASS_COUNTS = """
    SELECT label, count(*) AS n_records
    FROM (SELECT first(label ORDER BY labeled_at DESC NULLS LAST, label) AS label
          FROM class_records WHERE label IS NOT NULL GROUP BY record_id)
    GROUP BY label
"""

LABEL_TRANSITIONS = """
    SELECT label, current_label, count(*) AS n_rows
    FROM class_records LEFT JOIN (
        SELECT record_id, first(label ORDER BY labeled_at DESC NULLS LAST, label) AS current_label
        FROM class_records WHERE label IS NOT NULL GROUP BY record_id
    ) USING (record_id)
    GROUP BY label, current_label
"""

BUCKET_SKEW = """
    SELECT k, count(*)::INT AS used_buckets, first(bucket ORDER BY n DESC, bucket) AS fullest_bucket,
           max(n) AS max_bucket_size, max(n) * k / sum(n) AS skew
    FROM (SELECT k, ((record_id % k + k) % k)::INT AS bucket, count(*) AS n
          FROM class_records, unnest([4, 16, 31, 64, 200, 1000]) choices(k) GROUP BY ALL)
    GROUP BY k
"""

RECORD_ID_AUDIT = f"""
    WITH total AS (SELECT count(*) AS n FROM record_lines),
         ids AS (SELECT count(*) AS uses, count(DISTINCT label) AS labels,
                        record_id BETWEEN 0 AND (SELECT n FROM total) - 1 AS in_range
                 FROM (SELECT {PARSE_RECORD_SQL} FROM record_lines) WHERE record_id IS NOT NULL GROUP BY record_id)
    SELECT (SELECT n FROM total) AS n_lines, coalesce(sum(uses), 0)::BIGINT AS n_valid,
           coalesce(sum(uses) FILTER (NOT in_range), 0)::BIGINT AS n_out_of_range,
           (SELECT n FROM total) - count(*) FILTER (in_range) AS n_missing_ids,
           count(*) FILTER (uses > 1) AS n_reused_ids, count(*) FILTER (labels > 1) AS n_conflicting_ids
    FROM ids
"""

POINT_FILE_VALIDATION = f"""
    WITH parsed AS (SELECT *, len(vec) AS dim FROM (SELECT *, {PARSE_POINT_SQL} FROM point_lines)),
         judged AS (SELECT *, coalesce(dim <> (SELECT dim FROM parsed WHERE dim IS NOT NULL
                                               GROUP BY dim ORDER BY count(*) DESC, dim LIMIT 1), true) AS bad
                    FROM parsed)
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (dim IS NULL) AS n_malformed,
           count(dim) FILTER (bad) AS n_wrong_dimension, min(line_id) FILTER (bad) AS first_bad_line_id,
           arg_min(line, line_id) FILTER (bad) AS first_bad_line
    FROM judged GROUP BY file_name
"""
