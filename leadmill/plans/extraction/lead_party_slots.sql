-- uses: record_slots
SELECT source, lead_id, slot, party_id, name, responsible_user FROM record_slots WHERE origin = 'docs'
