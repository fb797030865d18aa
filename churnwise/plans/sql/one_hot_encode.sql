WITH lv AS (
  SELECT list_sort(list(DISTINCT type) FILTER (WHERE type IS NOT NULL)) AS t,
         list_sort(list(DISTINCT internet_service) FILTER (WHERE internet_service IS NOT NULL)) AS i,
         list_sort(list(DISTINCT gender) FILTER (WHERE gender IS NOT NULL)) AS g
  FROM customer_view
)
SELECT customer_id,
       CAST(list_transform(t[2:], lambda x: coalesce(CAST(type = x AS INTEGER), 0)) AS INTEGER[]) AS type_indicators,
       CAST(list_transform(i[2:], lambda x: coalesce(CAST(internet_service = x AS INTEGER), 0)) AS INTEGER[]) AS internet_service_indicators,
       CAST(list_transform(g[2:], lambda x: coalesce(CAST(gender = x AS INTEGER), 0)) AS INTEGER[]) AS gender_indicators
FROM customer_view, lv
