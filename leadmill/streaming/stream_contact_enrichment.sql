-- uses: lead_party_slots
SELECT source, lead_id AS id, party_id AS contacts_0_id, name AS contacts_0_name,
    responsible_user AS contacts_0_responsible_user
FROM lead_party_slots WHERE slot = 'contacts_0'
