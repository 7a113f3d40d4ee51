SELECT country, first(year ORDER BY co2 DESC, year) AS peak_year, max(co2) AS peak_co2,
    max(year) AS latest_year, arg_max(co2, year) AS latest_co2,
    latest_year - peak_year AS years_since_peak,
    if(peak_co2 > 0, 100 * latest_co2 / peak_co2, NULL) AS percent_of_peak
FROM panel
WHERE NOT isnan(co2)
GROUP BY country
