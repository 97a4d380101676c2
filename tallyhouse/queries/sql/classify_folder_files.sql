SELECT file_id, folder, file_name, kind, is_legacy, xlsx_typed FROM live_files
