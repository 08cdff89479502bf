SELECT date, count(*) AS snapshots,
       count(*) FILTER (WHERE ac_list IS NULL) AS null_lists,
       count(*) FILTER (WHERE ac_list IS NOT NULL AND len(ac_list) = 0) AS empty_lists,
       count(*) FILTER (WHERE ac_list IS NOT NULL AND total_ac <> len(ac_list)) AS mismatched,
       CAST(coalesce(sum(len(ac_list)), 0) AS BIGINT) AS entries,
       CAST(coalesce(sum(len(list_filter(ac_list, lambda e:
         NOT coalesce(CASE WHEN json_valid(e) THEN json_type(e) = 'OBJECT' END, false)))), 0) AS BIGINT) AS unparsable
FROM feed_snapshots
GROUP BY date
