SELECT source, id, nullif(name, '') AS name, price, nullif(responsible_user, '') AS responsible_user,
    created_at, nullif(tags, '') AS tags, lead_dozakrytie,
    nullif(lead_summa_oplaty_1, '') AS lead_summa_oplaty_1,
    nullif(lead_kommentarij, '') AS lead_kommentarij,
    CAST(len([c FOR c IN json_extract_string(to_json(w), '$.*') IF c <> '']) AS INT) AS filled_cells
FROM wide_leads w
