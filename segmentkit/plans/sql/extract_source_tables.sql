-- needs: potentials, payment, satisfaction
-- Rows stored per extract.
SELECT 'potentials' AS extract, count(*) AS row_count FROM potentials
UNION ALL SELECT 'payment', count(*) FROM payment
UNION ALL SELECT 'satisfaction', count(*) FROM satisfaction
