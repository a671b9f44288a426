-- The report lines of symbols that are listed with options.
-- uses: ingest_eod_archives
SELECT ingest_eod_archives.* FROM ingest_eod_archives JOIN listings USING (symbol) WHERE has_options
