-- reads: revisions_upsert
-- After the whole feed has streamed in, the landing table equals the batch merge.
select * from revisions_upsert
