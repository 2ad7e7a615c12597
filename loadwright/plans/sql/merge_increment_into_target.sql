{{current_state_snapshot}}
