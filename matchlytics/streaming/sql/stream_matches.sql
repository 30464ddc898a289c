SELECT * FROM build_matches
