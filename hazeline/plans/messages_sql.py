"""DuckDB reference queries for `messages`. Queries that return JSON are tested by decoding their output instead."""

from hazeline.plans.inputs_sql import ENRICHED_TOPIC, MESSAGE_TABLES, TOPIC_LINES

RAW_MESSAGE_DECODE = f"""
WITH {TOPIC_LINES}
SELECT batch_id AS message_no, line_no::INT AS row_pos, site_name, obs_date, angstrom_exponent, precipitable_water,
       latitude, longitude, elevation, coalesce(named, 0)::INT AS n_bands, coalesce(measured, 0)::INT AS n_measured
FROM lines
LEFT JOIN (SELECT batch_id, line_no, count(*) AS named FROM band_texts GROUP BY ALL) USING (batch_id, line_no)
LEFT JOIN (SELECT batch_id, line_no, count(*) AS measured FROM cells GROUP BY ALL) USING (batch_id, line_no)"""

MESSAGE_RECORD_DEDUP = f"WITH {ENRICHED_TOPIC}" + " UNION ALL ".join(f"""
    SELECT message_no, '{table}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS n_records,
           count(copies) AS n_distinct
    FROM batches LEFT JOIN (SELECT * EXCLUDE pos, count(*) AS copies FROM sent_{table} GROUP BY ALL) USING (message_no)
    GROUP BY message_no""" for table in MESSAGE_TABLES)
