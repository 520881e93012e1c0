-- include recorded_statuses
