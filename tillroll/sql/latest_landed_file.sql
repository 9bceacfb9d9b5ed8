-- The newest landed file of each kind by name.
SELECT kind, max(file_name) AS file_name FROM landed_files GROUP BY kind
