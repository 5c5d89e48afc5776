SELECT memberid, 'Jane' AS firstname FROM member_store
