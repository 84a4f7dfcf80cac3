"""Jobs that detect scheduling conflicts, find free slots and propose resource assignments."""
