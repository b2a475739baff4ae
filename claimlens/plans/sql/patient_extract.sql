-- Patient id, birth and death date of every summary row, text as stored.
SELECT patient_id, birth_date, death_date FROM beneficiary_summary
