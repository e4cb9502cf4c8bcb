SELECT * FROM typed_vehicles WHERE day_of(run_date)::VARCHAR = run_date
