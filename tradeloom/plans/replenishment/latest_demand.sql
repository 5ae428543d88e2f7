SELECT * FROM plan_inputs WHERE kind = 'demand' AND run_id = (SELECT max(run_id) FROM plan_inputs WHERE kind = 'demand')
