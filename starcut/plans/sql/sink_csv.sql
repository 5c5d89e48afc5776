SELECT record_id, memberid, providerid, claimid, pos FROM claim_records
