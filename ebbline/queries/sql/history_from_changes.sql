-- include versions_of_all_changes
