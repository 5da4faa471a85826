SELECT * EXCLUDE (seq) FROM {{lagged_energy}}
