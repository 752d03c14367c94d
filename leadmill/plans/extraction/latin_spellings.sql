-- The Latin identifier for every field name and contact name.
SELECT text, regexp_replace(array_to_string([
    CASE WHEN instr(letters, lower(letter)) = 0 THEN letter
         WHEN letter = lower(letter) THEN latin[instr(letters, letter)]
         ELSE upper(latin[instr(letters, lower(letter))][1]) || latin[instr(letters, lower(letter))][2:]
    END FOR letter IN regexp_extract_all(text, '(?s).')], ''), '[^\p{L}\p{N}_]', '', 'g') AS spelled
FROM (
    SELECT text, 'абвгдеёжзийклмнопрстуфхцчшщъыьэюя ' AS letters,
        split('a,b,v,g,d,e,e,zh,z,i,j,k,l,m,n,o,p,r,s,t,u,f,h,ts,ch,sh,sch,,y,,e,ju,ja,_', ',') AS latin
    FROM (
        SELECT concat(entity, '_', name) AS text FROM field_catalog UNION SELECT name FROM crm_contacts
    )
)
