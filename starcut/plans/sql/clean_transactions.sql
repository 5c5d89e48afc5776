WITH t AS (
    SELECT "ID", "Account", "Amount", "Date", coalesce("Description", 'Unknown') AS "Description"
    FROM finance_records
    WHERE NOT ("ID" IS NULL AND "Account" IS NULL AND "Amount" IS NULL AND "Date" IS NULL
               AND "Description" IS NULL)
)
SELECT "Account"."Number" AS "AccountNumber", "Amount", "Date", "Description"
FROM t WHERE ("Amount" IS NOT NULL AND "Amount" <> 0) OR "Description" = 'Unknown'
