-- Every stored alert with India time, rupee text in Indian digit grouping and a multiplier badge.
WITH parts AS (
  SELECT id, symbol, alert_timestamp, volume_multiplier,
         trade_price_inr AS a, trade_volume_inr AS v,
         CAST(abs(trade_price_inr) AS VARCHAR) AS a_txt, CAST(abs(trade_volume_inr) AS VARCHAR) AS v_txt
  FROM alert_store
), split AS (
  SELECT *,
         split_part(a_txt, '.', 1) AS a_int, split_part(a_txt, '.', 2) AS a_frac,
         split_part(v_txt, '.', 1) AS v_int, split_part(v_txt, '.', 2) AS v_frac
  FROM parts
)
SELECT id, upper(symbol) AS symbol_upper,
       strftime(timezone('Asia/Kolkata', alert_timestamp), '%H:%M:%S') AS alert_time_label,
       CASE WHEN a IS NOT NULL THEN
         (CASE WHEN a < 0 THEN '-' ELSE '' END) || '₹' ||
         (CASE WHEN length(a_int) <= 3 THEN a_int ELSE
            ltrim(reverse(regexp_replace(reverse(left(a_int, length(a_int) - 3)), '([0-9]{2})', '\1,', 'g')), ',')
            || ',' || right(a_int, 3) END) || '.' || a_frac END AS price_text,
       CASE WHEN v IS NOT NULL THEN
         (CASE WHEN v < 0 THEN '-' ELSE '' END) || '₹' ||
         (CASE WHEN length(v_int) <= 3 THEN v_int ELSE
            ltrim(reverse(regexp_replace(reverse(left(v_int, length(v_int) - 3)), '([0-9]{2})', '\1,', 'g')), ',')
            || ',' || right(v_int, 3) END) || '.' || v_frac END AS volume_text,
       CASE WHEN volume_multiplier IS NULL OR volume_multiplier = 0 THEN ''
            ELSE rtrim(rtrim(CAST(volume_multiplier AS VARCHAR), '0'), '.') || 'x Vol' END AS badge
FROM split
