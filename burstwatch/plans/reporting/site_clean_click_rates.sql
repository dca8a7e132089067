SELECT event_date, site,
    count(*) FILTER (is_view) AS view_count,
    count(*) FILTER (is_click) AS click_count,
    count(*) FILTER (is_view AND NOT is_bot) AS clean_views,
    count(*) FILTER (is_click AND NOT is_bot) AS clean_clicks,
    click_count / nullif(view_count, 0) AS raw_rate,
    clean_clicks / nullif(clean_views, 0) AS clean_rate
FROM (
    SELECT *, regexp_full_match(event_type, ' *[vV][iI][eE][wW] *') AS is_view,
        regexp_full_match(event_type, ' *[cC][lL][iI][cC][kK] *') AS is_click
    FROM ($results)
)
WHERE is_view OR is_click
GROUP BY event_date, site
