SELECT "ID", "Date",
       CASE WHEN regexp_full_match("Date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST("Date" AS DATE) END AS date_value,
       strftime(CASE WHEN regexp_full_match("Date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST("Date" AS DATE) END,
                '%Y-%m-%d') AS date_text
FROM finance_records
