-- The dated registrations that name a client.
SELECT * FROM {{plans/holders}} WHERE client_id IS NOT NULL AND sale_date IS NOT NULL
