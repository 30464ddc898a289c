SELECT *, make_timestamp(ts * 1000000)::DATE AS date FROM validate_pings
