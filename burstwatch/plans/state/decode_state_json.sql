SELECT * FROM ($usable_states)
