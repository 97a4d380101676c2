SELECT * EXCLUDE (in_window) FROM count_folder_rows WHERE in_window
