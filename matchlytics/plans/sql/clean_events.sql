SELECT * FROM validate_events ANTI JOIN unrecoverable_reports USING (id)
