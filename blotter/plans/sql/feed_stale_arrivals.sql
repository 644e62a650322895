-- reads:
-- Deliveries that arrived after a newer version of the same report had arrived.
select * from (
  select t.id, t.updated_on, t.received_at,
    (select max(r.updated_on) from report_feed r where r.id = t.id and r.received_at < t.received_at)
      as newest_seen_updated_on,
    t.deliveries
  from (select id, updated_on, received_at, count(*) as deliveries from report_feed group by 1, 2, 3) t
) s
where newest_seen_updated_on > updated_on
