SELECT model_version FROM model_aliases WHERE alias_name = 'prod' ORDER BY set_at DESC, change_id DESC LIMIT 1
