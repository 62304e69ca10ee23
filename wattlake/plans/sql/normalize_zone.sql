SELECT raw_zone, upper(regexp_replace(raw_zone, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS zone FROM (
  SELECT bidding_zone AS raw_zone FROM dayahead_feed UNION SELECT bidding_zone FROM intraday_feed
  UNION SELECT bidding_zone FROM load_feed UNION SELECT bidding_zone FROM generation_feed)
WHERE raw_zone IS NOT NULL
