-- uses: listings
SELECT * FROM listings
