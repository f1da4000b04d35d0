SELECT * FROM judged_containers
