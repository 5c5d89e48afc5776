SELECT providerid, count(*) AS rows,
       count(DISTINCT struct_pack(address1, address2, city, state, zip, phone)) AS distinct_records
FROM provider_records WHERE providerid IS NOT NULL
GROUP BY providerid HAVING count(*) >= 2
