-- uses: publish_stamps as stamps, stamped_metadata
SELECT * FROM stamped_metadata
