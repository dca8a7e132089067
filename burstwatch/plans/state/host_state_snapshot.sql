WITH feed AS ($recorded)
SELECT * FROM ($sliding_states)
