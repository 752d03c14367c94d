WITH RECURSIVE wanted AS (
    SELECT DISTINCT * FROM (
        SELECT source, contacts_0_id AS patient,
            unnest(string_split(lead_prichina_obraschenija, ', ')) AS service
        FROM wide_leads
    ) WHERE patient <> 0 AND service <> ''
), sizes AS (
    SELECT source, count(DISTINCT patient) AS baskets FROM wanted GROUP BY source
), subsets AS (
    SELECT source, patient, [service] AS services FROM wanted
    UNION ALL
    SELECT source, patient, list_append(services, service)
    FROM subsets JOIN wanted USING (source, patient) WHERE service > services[-1]
), frequent AS (
    SELECT source, services, baskets, count(*) AS patients
    FROM subsets JOIN sizes USING (source)
    GROUP BY ALL HAVING patients >= 3 AND patients * 1000 >= baskets
)
SELECT r.source, array_to_string(a.services, ', ') AS if_services, then_service, r.patients,
    r.patients / r.baskets AS support, r.patients / a.patients AS confidence,
    confidence / (b.patients / r.baskets) AS lift
FROM (SELECT *, unnest(services) AS then_service FROM frequent) r
JOIN frequent a ON a.source = r.source AND a.services = [s FOR s IN r.services IF s <> then_service]
JOIN frequent b ON b.source = r.source AND b.services = [then_service]
