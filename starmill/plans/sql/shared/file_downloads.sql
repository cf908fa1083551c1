-- Stands in for the table of this name: the downloads of both feeds, the later ones under odd ids.
SELECT * REPLACE (2 * download_id AS download_id) FROM file_downloads
UNION ALL SELECT * REPLACE (2 * download_id + 1 AS download_id) FROM later_downloads
