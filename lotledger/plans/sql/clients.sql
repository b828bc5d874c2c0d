-- The clients on file, under their compared ids.
SELECT upper(rtrim(client_id, ' ')) AS client_id, full_name FROM yard_clients
