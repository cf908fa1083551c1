-- uses: marts
SELECT * EXCLUDE (scope) FROM marts WHERE scope = 'all'
