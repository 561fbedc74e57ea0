SELECT DISTINCT file_name, record_index, pmid, operation FROM change_events
