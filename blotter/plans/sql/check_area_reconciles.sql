-- reads: fct_monthly_area_crimes, fct_crimes
-- One row when the rollup's total crime_count differs from the atomic row count.
select * from (
  select (select cast(sum(crime_count) as bigint) from fct_monthly_area_crimes) as snapshot_crimes,
         (select cast(count(*) as bigint) from fct_crimes) as atomic_crimes
) t where snapshot_crimes <> atomic_crimes
