SELECT prescription_id, medicine_id, dosage, 'delivered' AS origin
FROM good_prescription_lines
QUALIFY received_at = max(received_at) OVER (PARTITION BY prescription_id)
UNION ALL
SELECT *, 'stored' FROM prescriptions ANTI JOIN good_prescription_lines USING (prescription_id)
