-- The wide export, with times in UTC and only finite doubles.
SELECT COLUMNS(lambda c: NOT regexp_matches(c, 'date_|_index$|^coef_|_pcs$|^volume_|^energie$')),
       make_timestamp(epoch_us(COLUMNS('.*date_.*'))) AS '\0',
       if(isfinite(COLUMNS('.*_index$|^coef_.*|.*_pcs$|^volume_.*|^energie$')),
          COLUMNS('.*_index$|^coef_.*|.*_pcs$|^volume_.*|^energie$'), NULL) AS '\0'
FROM meter_periods
