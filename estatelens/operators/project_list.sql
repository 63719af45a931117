SELECT DISTINCT server_id, project_id, folder_name, project_name FROM ssis_projects
