SELECT memberid, regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits FROM member_store
