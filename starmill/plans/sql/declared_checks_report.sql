-- uses: column_failures
SELECT *, if(failures > 0, 'fail', 'pass') AS status FROM column_failures
