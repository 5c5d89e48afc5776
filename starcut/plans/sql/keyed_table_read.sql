SELECT memberid, firstname, lastname, dob, gender, hicn, address1, address2, city, state, zip, phone FROM member_store
