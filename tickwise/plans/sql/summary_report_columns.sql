-- Every stored summary with India-time labels and rupee text in Indian digit grouping.
WITH parts AS (
  SELECT id, symbol, window_start,
         avg_price_inr AS a, total_volume_inr AS v,
         CAST(abs(avg_price_inr) AS VARCHAR) AS a_txt, CAST(abs(total_volume_inr) AS VARCHAR) AS v_txt
  FROM summary_store
), split AS (
  SELECT *,
         split_part(a_txt, '.', 1) AS a_int, split_part(a_txt, '.', 2) AS a_frac,
         split_part(v_txt, '.', 1) AS v_int, split_part(v_txt, '.', 2) AS v_frac
  FROM parts
)
SELECT id, upper(symbol) AS symbol_upper, left(upper(symbol), 1) AS symbol_initial,
       strftime(timezone('Asia/Kolkata', window_start), '%Y-%m-%d %H:%M:%S') AS window_start_local,
       strftime(timezone('Asia/Kolkata', window_start), '%H:%M') AS window_start_label,
       CASE WHEN a IS NOT NULL THEN
         (CASE WHEN a < 0 THEN '-' ELSE '' END) || '₹' ||
         (CASE WHEN length(a_int) <= 3 THEN a_int ELSE
            ltrim(reverse(regexp_replace(reverse(left(a_int, length(a_int) - 3)), '([0-9]{2})', '\1,', 'g')), ',')
            || ',' || right(a_int, 3) END) || '.' || a_frac END AS avg_price_text,
       CASE WHEN v IS NOT NULL THEN
         (CASE WHEN v < 0 THEN '-' ELSE '' END) || '₹' ||
         (CASE WHEN length(v_int) <= 3 THEN v_int ELSE
            ltrim(reverse(regexp_replace(reverse(left(v_int, length(v_int) - 3)), '([0-9]{2})', '\1,', 'g')), ',')
            || ',' || right(v_int, 3) END) || '.' || v_frac END AS total_volume_text
FROM split
