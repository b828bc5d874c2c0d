-- Each registration with a posting, beside its client's totals.
SELECT r.*, total_sold, total_bought
FROM {{jobs/registration_balances}} r JOIN {{jobs/client_balances}} USING (client_id)
WHERE sold IS NOT NULL OR bought IS NOT NULL
