-- uses: lead_payments
WITH visits AS (
    SELECT l.source, l.id, lead_klinika AS clinic, lead_konsdoktor_perv_doktor AS doctor,
        coalesce(sum(amount), 0) AS timely, max(amount) > 0 AS has_paid
    FROM distinct_leads l
    LEFT JOIN lead_payments p ON p.source = l.source AND p.id = l.id
        AND pay_date BETWEEN lead_data_1oj_konsultatsii AND lead_data_1oj_konsultatsii + 30
    WHERE doctor IS NOT NULL AND lead_data_1oj_konsultatsii IS NOT NULL
    GROUP BY ALL
), doctors AS (
    SELECT source, clinic, doctor, count(*) AS consultations, count(*) FILTER (has_paid) AS converted,
        sum(timely)::DOUBLE AS revenue
    FROM visits GROUP BY ALL
)
SELECT *, converted / consultations * 100 AS conversion,
    sum(converted) OVER colleagues / sum(consultations) OVER colleagues * 100 AS clinic_conversion
FROM doctors WINDOW colleagues AS (PARTITION BY source, clinic)
