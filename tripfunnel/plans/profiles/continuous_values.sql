-- One row per labelled event and continuous input.
-- uses: training_matrix
UNPIVOT (
    SELECT seq, split, event_type,
           COLUMNS(* EXCLUDE (seq, split, event_type, weight, origin, destination, od_pair,
               d_origin, d_destination, d_od_pair, d_num_adults, d_num_children))::DOUBLE
    FROM training_matrix
) ON COLUMNS(* EXCLUDE (seq, split, event_type)) INTO NAME feature VALUE value
